"""Near-duplicate detection by SimHash, with covering locality-sensitive hashing.

Fingerprints follow Charikar (2002). Candidates come from the covering bit masks of Pagh,
"Locality-sensitive hashing without false negatives" (2016), so no pair within the radius is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    struct,
)
from xxhash import xxh64_intdigest

from filmloom.llm.blocks import apply_text_kernel, concat_ranges, rebatch_by_key
from filmloom.llm.corpus import filter_with_doc_id, salted_lookup
from filmloom.llm.words import Words
from filmloom.operators.components import connected_components, union_components
from filmloom.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles), np.repeat(widths, n_shingles)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n_shingles.sum()
    )

    # Per-text byte histograms take 8 passes, whereas counting individual bits would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, as a signed long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half of the shingles, duplicates included, so a tie gives 0. A text with fewer than
    ``shingle_words`` words is one shingle, and a text with no words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all cleared by some mask.

    Each bit position gets a non-zero binary vector of length ``radius + 1``, and mask ``v`` keeps
    the bits whose vector has an odd dot product with ``v``. The vectors of ``radius`` bits cannot
    span the whole space, so some non-zero ``v`` is orthogonal to them all.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "The masks double with every bit of distance; choose 0 to 10 bits."
        )
    vectors = np.arange(1, 2 << radius)
    bit_vectors = np.resize(np.random.default_rng(_SEED).permutation(vectors), 64)
    mask_bits = np.bitwise_count(vectors[:, None] & bit_vectors) % 2
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def _build_candidate_cells(
    fingerprints: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Assign fingerprints to candidate groups of bounded size, as ``(cell, fingerprint)`` rows.

    Any two fingerprints within ``radius`` share a cell. Buckets with more than ``block_size``
    values are hash-partitioned into blocks, with one cell per pair of blocks.
    """
    masks = array(*[lit(mask).cast("long") for mask in covering_masks(radius)])
    entries = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .filter("blocks > 1")
    )
    return (
        entries.join(skewed_buckets, "bucket", "left")
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
            "fingerprint",
        )
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints within each cell, and yield a spanning forest instead of all pairs."""
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bits = fingerprints.view(np.uint64)
        row_indices = np.arange(len(batch))
        remaining_in_cell = np.searchsorted(cells, cells, "right") - row_indices - 1
        roots, active = row_indices.copy(), row_indices
        for offset in range(1, remaining_in_cell.max() + 1):
            active = active[remaining_in_cell[active] >= offset]
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + offset]) <= radius
            ]
            roots = union_components(roots, matches, matches + offset)
        is_non_root = roots != row_indices
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, block_size: int = 512
) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct fingerprints as all pairs in ``radius`` would."""
    return (
        _build_candidate_cells(fingerprints, radius, block_size)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(partial(_find_spanning_edges, radius=radius), "a long, b long")
        .distinct()
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``(doc_id, fingerprint, component_id)`` per document.

    Documents are connected if their `simhash` Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Null and empty texts
    have fingerprint 0, so they form one cluster. Fingerprints are deduplicated before the search,
    so a set of exact duplicates costs the same as one document.
    """
    fingerprints = materialize(
        filter_with_doc_id(docs).select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance)
    )
    joined = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = materialize(
        joined.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = salted_lookup(
        members, component_ids, "component", spread_by="fingerprint"
    )
    return salted_lookup(
        fingerprints, component_lookup, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with a null id are dropped. Rows that share an id are kept or dropped together, then
    deduplicated on ``(doc_id, text)``.
    """
    clusters = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = materialize(
        clusters.filter("doc_id = component_id").select("doc_id")
    )
    canonical_rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    dedup_window = Window.partitionBy("doc_id", "row.text").orderBy(tiebreaker)
    return (
        canonical_rows.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )
