"""Exact and approximate nearest-neighbour search over sparse vectors, by cosine similarity.

The exact search hash-partitions the vectors into blocks and compares every pair of blocks. Compute
is quadratic in the number of vectors, but shuffle and storage are not: each block is stored once,
and a task streams the other blocks against its own, keeping only a running top-k.

The approximate search indexes each vector by its highest-weighted shared features, sorts by that
feature's weight, and compares consecutive blocks with one matrix product. A vector's candidates are
those with a similar weight for a feature, as in near duplicates (sorted neighbourhoods; Hernández
and Stolfo, 1995), and those with the highest weight for it (champion lists; Manning, Raghavan and
Schütze, 2008). The cost per vector is independent of feature frequency.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from filmloom.frames import run_concurrently
from filmloom.functions.bm25 import SCORE_DECIMALS, score_desc
from filmloom.operators.ordering import top_per_group
from filmloom.scratch import materialize


class SearchWidth(NamedTuple):
    """Approximate search settings: features indexed per vector, and vectors per block."""

    probes: int
    block_size: int


class QualityNotReachedError(RuntimeError):
    """Raised when even the widest search misses the requested quality."""


SEARCH_WIDTHS = (
    SearchWidth(6, 128),
    SearchWidth(12, 256),
    SearchWidth(24, 512),
    SearchWidth(48, 1_024),
    SearchWidth(96, 2_048),
)

# Features per matrix product. Chunking bounds memory use, so vectors may be of any length.
_FEATURES_AT_ONCE = 4_096

# Number of vectors sampled to measure search quality. Each is compared with all other vectors.
_QUALITY_SAMPLE_SIZE = 64

# Vectors indexed by the same feature are salted into partitions of about this size.
_VECTORS_PER_PARTITION = 50_000

# Approximate limits on the vectors and weights per block in the exact search.
_BLOCK_VECTORS = 16_384
_WEIGHTS_PER_BLOCK = 1_000_000

# Number of tasks that each block's comparisons are split across.
_NUM_SPLITS = 4

_VECTOR_COLUMNS = ["id", "features", "weights"]
_PAIRS_SCHEMA = "id string, neighbour string, similarity double"

Batches = Iterator[pa.RecordBatch]


def _top_pairs_in_block(
    block: pa.RecordBatch, num_queries: int, size: int
) -> pa.RecordBatch:
    """Return the top ``size`` in-block neighbours of each of the first ``num_queries`` vectors."""
    row_indices = pc.list_parent_indices(block["features"]).to_numpy()
    features = block["features"].flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(features) > 1
    columns = (is_shared.cumsum() - 1)[features]
    shared_mask = is_shared[features]
    weights = block["weights"].flatten().to_numpy()
    num_shared = is_shared.sum()
    cosines = np.zeros((min(num_queries, block.num_rows), block.num_rows))
    for start in range(0, num_shared, _FEATURES_AT_ONCE):
        dense = np.zeros((block.num_rows, min(num_shared - start, _FEATURES_AT_ONCE)))
        chunk_mask = (
            shared_mask & (start <= columns) & (columns < start + _FEATURES_AT_ONCE)
        )
        dense[row_indices[chunk_mask], columns[chunk_mask] - start] = weights[
            chunk_mask
        ]
        cosines += dense[:num_queries] @ dense.T
    np.fill_diagonal(cosines, 0)

    top_indices = np.argpartition(-cosines, min(size, block.num_rows) - 1)[:, :size]
    rows, positions = np.nonzero(np.take_along_axis(cosines, top_indices, 1))
    neighbours = top_indices[rows, positions]
    pairs = [
        block["id"].take(rows),
        block["id"].take(neighbours),
        cosines[rows, neighbours],
    ]
    return pa.record_batch(pairs, ["id", "neighbour", "similarity"])


def _deduplicate_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a block by id, so that no vector appears twice in another's top-k."""
    return block.take(pc.index_in(block["id"].unique(), block["id"]))


def _split_into_blocks(batches: Batches, block_size: int) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, block_size):
            yield batch.slice(start, block_size)


def _compare_indexed_blocks(batches: Batches, size: int, block_size: int) -> Batches:
    """Yield each block's top pairs, carrying its last feature's champion list to the next block."""
    champions = []
    for block in _split_into_blocks(batches, block_size):
        block = pa.concat_batches([*champions, block])
        yield _top_pairs_in_block(_deduplicate_block(block), len(block), size)
        last_probe_rows = block.filter(pc.equal(block["probe"], block["probe"][-1]))
        champions = [last_probe_rows.slice(0, block_size // 4)]


def _compare_with_sample(controls: pa.Table, batches: Batches, size: int) -> Batches:
    """Compare the sample vectors in ``controls`` with all other vectors."""
    for block in _split_into_blocks(batches, 4 * _QUALITY_SAMPLE_SIZE):
        block = pa.concat_batches([*controls.cast(block.schema).to_batches(), block])
        yield _top_pairs_in_block(_deduplicate_block(block), len(controls), size)


def _scores(cosines: np.ndarray) -> np.ndarray:
    """Quantise cosines to whole numbers with the same order and ties as in `_rank_neighbours`."""
    return np.floor(cosines * 10**SCORE_DECIMALS + 0.5)


def _top_pairs_between(queries: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    """Return the top ``size`` candidates per query, breaking ties as in `_rank_neighbours`."""
    ids, features, weights = (
        c.combine_chunks() for c in candidates.sort_by("id").select(_VECTOR_COLUMNS)
    )
    index_features = features.flatten().to_numpy()
    order = np.argsort(index_features)
    row_indices = pc.list_parent_indices(features).to_numpy()[order]
    index_features = index_features[order]
    index_weights = weights.flatten().to_numpy()[order]
    self_indices = pc.index_in(queries["id"], ids).fill_null(-1).to_numpy()

    neighbours, similarities = [], []
    for self_index, query_features, query_weights in zip(
        self_indices, queries["features"], queries["weights"]
    ):
        starts = np.searchsorted(index_features, query_features.values.to_numpy())
        counts = (
            np.searchsorted(index_features, query_features.values.to_numpy(), "right")
            - starts
        )
        positions = np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        products = (
            np.repeat(query_weights.values.to_numpy(), counts)
            * index_weights[positions]
        )
        cosines = np.bincount(row_indices[positions], products).astype(
            float, copy=False
        )
        matches = np.flatnonzero(cosines)
        matches = matches[matches != self_index]
        if len(matches) > size:
            matches = matches[
                np.argpartition(matches - _scores(cosines[matches]) * len(ids), size)[
                    :size
                ]
            ]
        neighbours.append(matches)
        similarities.append(cosines[matches])
    rows = np.repeat(
        np.arange(len(neighbours)), [len(matches) for matches in neighbours]
    )
    pairs = (
        queries["id"].take(rows),
        ids.take(np.concatenate(neighbours)),
        np.concatenate(similarities),
    )
    return pa.table(pairs, ["id", "neighbour", "similarity"])


def _top_pairs_per_query(pairs: pa.Table, size: int) -> pa.Table:
    """Keep the top ``size`` pairs per query, breaking ties as in `_rank_neighbours`."""
    scored = pairs.append_column(
        "order", pa.array(-_scores(pairs["similarity"].to_numpy()))
    )
    ranked = scored.sort_by(
        [(name, "ascending") for name in ("id", "order", "neighbour")]
    )
    query_indices = ranked["id"].combine_chunks().dictionary_encode().indices.to_numpy()
    ranks = np.arange(len(query_indices)) - np.searchsorted(
        query_indices, query_indices
    )
    return ranked.filter(ranks < size).drop_columns("order")


def _compare_blocks(meetings: Batches, size: int) -> Batches:
    """Yield each query's top ``size`` neighbours across the block pairs in this partition."""
    top_pairs: dict[int, pa.Table] = {}
    for batch in meetings:
        for block_id, *sides in zip(
            batch["block"].to_pylist(), batch["vectors"], batch["others"]
        ):
            pairs = _top_pairs_between(
                *(pa.Table.from_struct_array(s.values) for s in sides), size
            )
            if block_id in top_pairs:
                pairs = _top_pairs_per_query(
                    pa.concat_tables([top_pairs[block_id], pairs]), size
                )
            top_pairs[block_id] = pairs
    for pairs in top_pairs.values():
        yield from pairs.to_batches()


def _rank_neighbours(pairs: DataFrame, size: int) -> DataFrame:
    ranked = top_per_group(
        pairs, ["id"], [score_desc("similarity"), "neighbour"], size, "rank"
    )
    return ranked.select("id", "neighbour", "rank", "similarity")


def _sum_similarity(pairs: DataFrame) -> float:
    return pairs.selectExpr("coalesce(sum(similarity), 0)").first()[0]


def _build_unit_vectors(weights: DataFrame) -> DataFrame:
    """Build one unit vector per id, highest weight first; ``parts`` is 0 for unshared features."""
    parts_expr = f"if(holders > 1, int(ceil(holders / {_VECTORS_PER_PARTITION})), 0)"
    entry_expr = f"struct(weight, xxhash64(feature) AS feature, {parts_expr} AS parts)"
    return materialize(
        weights.groupBy("id")
        .agg(
            expr(f"sort_array(collect_list({entry_expr}), false) AS entries"),
            expr("sqrt(sum(weight * weight)) AS norm"),
        )
        .selectExpr(
            "id",
            "entries.feature AS features",
            "transform(entries.weight, weight -> weight / norm) AS weights",
            "entries.parts",
        )
    )


def _build_unit_vector_blocks(weights: DataFrame) -> DataFrame:
    """Hash-partition unit ``vectors`` into blocks, with one row and one file per ``block``."""
    num_vectors, num_weights = weights.selectExpr(
        "approx_count_distinct(id)", "count(*)"
    ).first()
    cores = weights.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(
            num_vectors / _BLOCK_VECTORS,
            num_weights / _WEIGHTS_PER_BLOCK,
            math.sqrt(cores),
        )
    )
    features_expr = "transform(entries, entry -> xxhash64(entry.feature)) AS features"
    weights_expr = "transform(entries, entry -> entry.weight / norm) AS weights"
    return materialize(
        weights.withColumn("block", expr(f"int(pmod(xxhash64(id), {num_blocks}))"))
        .repartitionById(num_blocks, "block")
        .groupBy("block", "id")
        .agg(
            expr("sort_array(collect_list(struct(weight, feature)), false) AS entries"),
            expr("sqrt(sum(weight * weight)) AS norm"),
        )
        .groupBy("block")
        .agg(
            expr(
                f"collect_list(struct(id, {features_expr}, {weights_expr})) AS vectors"
            )
        )
    )


def _search_neighbours(vectors: DataFrame, size: int, width: SearchWidth) -> DataFrame:
    shared_expr = (
        "filter(arrays_zip(features, weights, parts), entry -> entry.parts > 0)"
    )
    indexed = (
        vectors.selectExpr(
            "*",
            f"inline(slice({shared_expr}, 1, {width.probes})) AS (probe, weight, n)",
        )
        .withColumn("part", expr("pmod(hash(id), n)"))
        .repartition("probe", "part")
        .sortWithinPartitions("probe", "part", expr("round(-weight, 9)"), "id")
        .select(*_VECTOR_COLUMNS, "probe")
    )
    compare = partial(_compare_indexed_blocks, size=size, block_size=width.block_size)
    candidates = indexed.mapInArrow(compare, _PAIRS_SCHEMA).repartition("id")
    pairs = candidates.groupBy("id", "neighbour").agg(
        expr("max(similarity) AS similarity")
    )
    return materialize(_rank_neighbours(pairs, size))


def _compute_quality_baseline(vectors: DataFrame, size: int) -> tuple[list[str], float]:
    """Return ids sampled by hash and the total similarity of their exact nearest neighbours."""
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(_QUALITY_SAMPLE_SIZE)
        .select(_VECTOR_COLUMNS)
        .toArrow()
    )
    pairs = vectors.select(_VECTOR_COLUMNS).mapInArrow(
        partial(_compare_with_sample, sample, size=size), _PAIRS_SCHEMA
    )
    return sample["id"].to_pylist(), _sum_similarity(_rank_neighbours(pairs, size))


def find_exact_neighbours(weights: DataFrame, size: int) -> DataFrame:
    """Return each vector's ``size`` nearest neighbours as ``(id, neighbour, rank, similarity)``.

    See `find_nearest_neighbours` for the schema of ``weights``. All pairs of vectors that share a
    feature are compared; other pairs are never neighbours. Ties are broken by ascending id.
    """
    blocks = _build_unit_vector_blocks(weights)
    candidate_blocks = blocks.selectExpr("vectors AS others").coalesce(_NUM_SPLITS)
    # This join needs no shuffle: a task buffers one split of the right side and streams the left.
    block_pairs = candidate_blocks.hint("shuffle_replicate_nl").crossJoin(blocks)
    pairs = block_pairs.mapInArrow(partial(_compare_blocks, size=size), _PAIRS_SCHEMA)
    return materialize(_rank_neighbours(pairs, size))


def find_nearest_neighbours(
    weights: DataFrame,
    size: int,
    min_quality: float = 0.87,
    widths: Sequence[SearchWidth] = SEARCH_WIDTHS,
) -> DataFrame:
    """Return up to ``size`` neighbours per vector as ``(id, neighbour, rank, similarity)``.

    ``weights`` has a positive ``weight`` per ``id`` and ``feature``, plus ``holders``, the number
    of vectors with that feature. Similarities are exact, but neighbour selection is approximate.
    The search is widened until the total similarity for a sample of vectors is at least
    ``min_quality`` times that of their exact neighbours. Raises `QualityNotReachedError` if no
    width is sufficient.
    """
    vectors = _build_unit_vectors(weights)
    initial_jobs = [
        partial(_compute_quality_baseline, vectors, size),
        partial(_search_neighbours, vectors, size, widths[0]),
    ]
    (sample_ids, exact_total), neighbours = run_concurrently(
        weights.sparkSession, initial_jobs
    )
    remaining_widths = iter(widths[1:])
    while (
        approx_total := _sum_similarity(neighbours.filter(col("id").isin(sample_ids)))
    ) < min_quality * exact_total:
        if (width := next(remaining_widths, None)) is None:
            actual_quality = approx_total / exact_total
            raise QualityNotReachedError(
                f"The widest search has a quality of only {actual_quality:.2f}."
            )
        neighbours = _search_neighbours(vectors, size, width)
    return neighbours
