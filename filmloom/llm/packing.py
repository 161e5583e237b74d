"""Pack documents into training sequences by power-of-two decomposition.

Implements dataset decomposition (Pouransari et al., 2024). Each document is split according to the
binary representation of its length, and chunks of equal length form a bucket. Every chunk is its
own sequence, so sequences never cross document boundaries or need padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, spark_partition_id

from filmloom.llm.blocks import sizes_to_offsets, concat_ranges
from filmloom.llm.corpus import select_texts, exclusive_running_sum
from filmloom.llm.tokens import DocumentEncoder
from filmloom.scratch import materialize, materialize_with_count

# Row limit for broadcasting the sequence id offsets, which have one row per partition and length.
_MAX_BROADCAST_SHIFTS = 2_000_000

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, rank_in_part long"


def _decompose_documents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's documents into sequences, longest first, and number them per length."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    next_ranks = np.zeros_like(bucket_lengths)
    for doc_ids, doc_lengths, token_ids in encoder.encode(batches):
        sequence_counts = doc_lengths[:, None] // bucket_lengths
        sequence_counts[:, 1:] %= 2
        lengths = np.repeat(
            np.tile(bucket_lengths, len(doc_lengths)), sequence_counts.ravel()
        )
        doc_indices = np.repeat(
            np.arange(len(doc_lengths)), sequence_counts.sum(axis=1)
        )
        first_ranks = next_ranks + sequence_counts.cumsum(axis=0) - sequence_counts
        next_ranks += sequence_counts.sum(axis=0)

        token_offsets = sizes_to_offsets(lengths)
        byte_offsets = (4 * token_offsets).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(token_ids.astype("<u4")),
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_indices],
                "start": token_offsets[:-1]
                - sizes_to_offsets(doc_lengths)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
                "rank_in_part": concat_ranges(
                    first_ranks.ravel(), sequence_counts.ravel()
                ),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Return one row per sequence: a chunk of one document whose ``length`` is a power of two.

    ``ids`` holds the token ids as little-endian uint32 values. The chunk begins at offset ``start``
    in the ``doc_tokens`` tokens of document ``doc_id``, which end with ``end_id``. ``sequence_id``
    is contiguous from 0, longest bucket first. ``batch`` splits each bucket into batches of
    ``batch_tokens`` tokens, so that a training step costs the same for every bucket.

    Null or empty text yields one sequence containing ``end_id``. Duplicate rows are each packed.
    Token data is never sorted: within a bucket, sequences are numbered in input partition
    order.
    """
    is_power_of_two = max_length > 0 and max_length.bit_count() == 1
    if not is_power_of_two or batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_path, end_id)
    sequences_df = materialize(
        select_texts(docs)
        .mapInArrow(
            partial(_decompose_documents, encoder=encoder, max_length=max_length),
            _SEQUENCE_SCHEMA,
        )
        .withColumn("part", spark_partition_id()),
        compression="zstd",
    )
    offsets_df, num_offsets = materialize_with_count(
        sequences_df.groupBy("length", "part")
        .count()
        .withColumn(
            "first_id", exclusive_running_sum("count", [desc("length"), "part"])
        )
        .withColumn(
            "first_rank", exclusive_running_sum("count", ["part"], within=["length"])
        )
    )
    if num_offsets <= _MAX_BROADCAST_SHIFTS:
        offsets_df = broadcast(offsets_df)
    return sequences_df.join(offsets_df, ["length", "part"]).selectExpr(
        "first_id + rank_in_part AS sequence_id",
        f"(first_rank + rank_in_part) * length div {batch_tokens} AS batch",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )
