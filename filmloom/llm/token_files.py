"""Read and write token ids as seekable Zstandard files with per-document random access.

A dataset is a directory containing:

- ``shards/*.zst``: one frame per document, in ascending ``doc_id`` order. Token ids are
  little-endian uint16, or uint32 if the vocabulary requires it.
- ``manifest``: a Parquet table with one row per shard, holding its ``file``, ``id_bytes``, the
  ``doc_ids`` and ``doc_tokens`` of its frames, and its global token offset in ``start``.

Each task attempt writes uniquely named shards, and only those from the attempt that Spark commits
are listed in the manifest. Executor loss can therefore leave orphaned files, but not corrupt data.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
)

from filmloom import files
from filmloom.llm.blocks import BLOCK_BYTES, sizes_to_offsets
from filmloom.llm.corpus import filter_with_doc_id, select_texts, exclusive_running_sum
from filmloom.llm.seekable import FrameReader, FrameWriter
from filmloom.llm.tokens import DocumentEncoder
from filmloom.scratch import materialize, write_table

_SHARD_DOCUMENTS = 1 << 17

_SHARD_SCHEMA = "file string, id_bytes long, n_tokens long, doc_ids array<long>, doc_tokens array<long>"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: DocumentEncoder,
    uri: str,
    shard_tokens: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as shards named in document order, and yield their metadata."""
    fs, folder = FileSystem.from_uri(uri)
    id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
    documents = chain.from_iterable(
        zip(
            doc_ids.tolist(),
            np.split(ids.astype(f"<u{id_bytes}"), np.cumsum(sizes)[:-1]),
        )
        for doc_ids, sizes, ids in encoder.encode(batches)
    )
    for shard_index, first_doc in enumerate(documents):
        name = f"shards/{TaskContext.get().partitionId():07}-{shard_index:05}-{uuid4().hex}.zst"
        doc_ids, doc_tokens, n_tokens = [], [], 0
        fs.create_dir(f"{folder}/shards")
        path = f"{folder}/{name}"
        with fs.open_output_stream(
            path, compression=None, buffer_size=BLOCK_BYTES
        ) as file:
            writer = FrameWriter(file, level)
            for doc_id, ids in chain([first_doc], documents):
                writer.write(ids.tobytes())
                doc_ids.append(doc_id)
                doc_tokens.append(len(ids))
                n_tokens += len(ids)
                if n_tokens >= shard_tokens or len(doc_ids) == _SHARD_DOCUMENTS:
                    break
            writer.finish()
        shard = {"file": name, "id_bytes": id_bytes, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist(
            [shard | {"doc_ids": doc_ids, "doc_tokens": doc_tokens}]
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
    level: int = 3,
) -> DataFrame:
    """Tokenize documents into a new dataset, appending ``end_id`` to each, and return its manifest.

    Executors write to ``folder`` through PyArrow, so it must be on a shared filesystem, HDFS or an
    object store. A null or empty text is stored as just ``end_id``. Rows that share an id are all
    stored, ordered by text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a data set.")
    write_partition = partial(
        _write_shards,
        encoder=DocumentEncoder(spark, tokenizer_path, end_id),
        uri=files.qualify_path(spark, folder),
        shard_tokens=shard_tokens,
        level=level,
    )
    ordered = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = materialize(ordered.mapInArrow(write_partition, _SHARD_SCHEMA))
    offsets = shards.select(
        "file", exclusive_running_sum("n_tokens", ["file"]).alias("start")
    )
    return write_table(shards.join(offsets, "file"), f"{folder}/manifest")


def _read_shard(
    fs: FileSystem, folder: str, shard: pa.StructScalar
) -> Iterator[pa.RecordBatch]:
    doc_ids, sizes, frame_indices = (
        shard[name].values.to_numpy() for name in ("doc_ids", "doc_tokens", "frames")
    )
    offsets = shard["start"].as_py() + sizes_to_offsets(sizes)[:-1]
    path = f"{folder}/{shard['file']}"
    id_dtype = f"<u{shard['id_bytes']}"
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(4 * sizes[frame_indices]) // BLOCK_BYTES)) + 1
    )
    with fs.open_input_file(path) as file:
        reader = FrameReader(file, path)
        for block in np.split(frame_indices, split_points):
            ids = [
                np.frombuffer(reader.read(i), id_dtype).astype("<u4").tobytes()
                for i in block
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[block],
                    "start": offsets[block],
                    "n_tokens": sizes[block],
                    "ids": ids,
                }
            )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for shard in batch.to_struct_array():
            yield from _read_shard(fs, folder, shard)


def read_token_files(
    spark: SparkSession, folder: str, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all documents, or those in ``requested_docs``.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is the document's global token
    offset. Only the requested frames are read, and a checksum mismatch fails the job. Null,
    duplicate and unknown ``doc_id`` values in ``requested_docs`` add no rows.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if requested_docs is None:
        shards = manifest.withColumn("frames", sequence(lit(0), size("doc_ids") - 1))
    else:
        frames = (
            manifest.select("file", posexplode("doc_ids").alias("frame", "doc_id"))
            .join(
                filter_with_doc_id(requested_docs).select("doc_id"),
                "doc_id",
                "left_semi",
            )
            .groupBy("file")
            .agg(sort_array(collect_list("frame")).alias("frames"))
        )
        shards = manifest.join(frames, "file")
    # Each row represents a whole file, so base the partition count on rows rather than bytes.
    return shards.repartition(max(manifest.count(), 1), "file").mapInArrow(
        partial(_read_shards, uri=files.qualify_path(spark, folder)), _DOCUMENT_SCHEMA
    )
