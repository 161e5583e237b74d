"""Exact Jaccard set-similarity joins that avoid an all-pairs comparison."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from filmloom.frames import union_all
from filmloom.scratch import materialize

# Rows with identical sets are paired in blocks of about this size.
DUPLICATE_BLOCK_SIZE = 500


def _add_column_suffix(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )


def _apply_prefix_filter(
    shared_members: DataFrame, sizes: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Keep the members that could be the rarest item their set shares with a similar set.

    Each row includes ``remaining``, the number of its set's items that are at least as frequent,
    plus the set's ``size``, its number of ``shareable`` items and their 64-bit ``signature``. The
    windows run over one row per set and frequency, not per item, so a huge set is never sorted.
    """
    frequency_buckets = (
        shared_members.groupBy("set", "count")
        .agg(
            expr("count(*) AS items"), expr("bit_or(shiftleft(1L, hash(item))) AS bits")
        )
        .selectExpr(
            "set",
            "count",
            "sum(items) OVER (PARTITION BY set ORDER BY count DESC) AS remaining",
            "sum(items) OVER (PARTITION BY set) AS shareable",
            "bit_or(bits) OVER (PARTITION BY set) AS signature",
        )
        .join(sizes, "set")
        .filter(f"remaining >= {min_shared}")
        .filter(f"remaining * {threshold.denominator} >= size * {threshold.numerator}")
    )
    return materialize(
        shared_members.join(frequency_buckets, ["set", "count"]).drop("count")
    )


def find_similar_sets(
    members: DataFrame, sizes: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Return ``(set_a, set_b, shared, jaccard)`` for pairs meeting ``threshold`` and ``min_shared``.

    ``members`` holds distinct ``(set, item)`` rows and ``sizes`` each set's ``size``. Sets are
    joined only on their rarest items, where any qualifying pair must overlap (prefix filtering;
    Xiao et al., 2008), so an item found in most sets generates no candidates. Most remaining
    candidates are pruned by the Hamming distance of their signatures (Sandes et al., 2017). The
    rest are verified with an exact overlap count.
    """
    ratio = Fraction(str(threshold))

    def build_threshold_predicate(
        overlap: str, total_size: str = "size_a + size_b"
    ) -> str:
        scale = ratio.numerator + ratio.denominator
        return f"({overlap}) * {scale} >= ({total_size}) * {ratio.numerator}"

    shared_items = materialize(members.groupBy("item").count().filter("count > 1"))
    shared_members = materialize(members.join(shared_items, "item"))
    prefixes = _apply_prefix_filter(shared_members, sizes, ratio, min_shared)
    candidates = materialize(
        _add_column_suffix(
            prefixes.filter(build_threshold_predicate("remaining", "2 * size")),
            "a",
            "item",
        )
        .join(_add_column_suffix(prefixes, "b", "item"), "item")
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(build_threshold_predicate("least(remaining_a, remaining_b)"))
        .filter(
            build_threshold_predicate(
                "(shareable_a + shareable_b - bit_count(signature_a ^ signature_b)) div 2"
            )
        )
        .selectExpr("set_a", "set_b", "size_a + size_b AS sizes")
        .distinct()
    )
    return (
        candidates.join(shared_members.selectExpr("set AS set_a", "item"), "set_a")
        .join(shared_members.selectExpr("set AS set_b", "item"), ["set_b", "item"])
        .groupBy("set_a", "set_b", "sizes")
        .agg(expr("count(*) AS shared"))
        .filter(
            f"shared >= {min_shared} AND {build_threshold_predicate('shared', 'sizes')}"
        )
        .selectExpr(
            "least(set_a, set_b) AS set_a",
            "greatest(set_a, set_b) AS set_b",
            "shared",
            "shared / (sizes - shared) AS jaccard",
        )
    )


def _find_similar_with_duplicates(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    min_shared: int,
    copy_block: int,
) -> DataFrame:
    """Run `find_similar_sets` on ``sets (id, digest, size)`` with ``members (id, item)``.

    Identical sets are deduplicated before comparison. Set pairs are expanded to row pairs only at
    the end, in salted blocks, so a large group of duplicates is spread across many tasks. Until
    then each set uses a numeric surrogate key, so its items do not each carry a long id.
    """
    groups = materialize(
        sets.filter(f"size >= {min_shared}")
        .groupBy("digest", "size")
        .agg(
            expr("min(id) AS first"),
            expr(f"int(ceil(count(*) / {copy_block})) AS blocks"),
        )
        .withColumn("set", monotonically_increasing_id())
    )
    members = members.toDF("first", "item").join(groups, "first").select("set", "item")
    grouped = sets.join(groups, ["digest", "size"])
    salted_ids = grouped.selectExpr("set", "pmod(hash(id), blocks) AS block", "id")
    blocks = groups.selectExpr("set", "explode(sequence(0, blocks - 1)) AS block")

    self_pairs = grouped.filter("id != first").selectExpr(
        "set AS set_a", "set AS set_b", "size AS shared", "1D AS jaccard"
    )
    similar_pairs = find_similar_sets(
        members, groups.select("set", "size"), threshold, min_shared
    )
    pairs = union_all([similar_pairs, self_pairs.distinct()])
    for side in "ab":
        pairs = pairs.join(_add_column_suffix(blocks, side), f"set_{side}")
    pairs = pairs.repartition("set_a", "block_a")
    for side in "ab":
        pairs = pairs.join(
            _add_column_suffix(salted_ids, side), [f"set_{side}", f"block_{side}"]
        )
    return pairs.filter("set_a != set_b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b", "shared", "jaccard"
    )


def find_similar_groups(
    members: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Return ``(id_a, id_b, shared, jaccard)`` for similar groups of distinct ``(id, item)`` rows.

    A group's items are never collected into an array.
    """
    digest_expr = "struct(bit_xor(xxhash64(item)) AS high, bit_xor(xxhash64(1, item)) AS low) AS digest"
    sets = materialize(
        members.groupBy("id").agg(expr(digest_expr), expr("count(*) AS size"))
    )
    return _find_similar_with_duplicates(
        sets, members, threshold, min_shared, DUPLICATE_BLOCK_SIZE
    )


def find_similar_rows(
    rows: DataFrame, threshold: float, copy_block: int = DUPLICATE_BLOCK_SIZE
) -> DataFrame:
    """Return ``(id_a, id_b, jaccard)`` for pairs of ``(id, items)`` rows meeting ``threshold``."""
    sets = materialize(
        rows.selectExpr("id", "sort_array(array_distinct(items)) AS items").selectExpr(
            "*",
            "struct(xxhash64(items) AS high, xxhash64(1, items) AS low) AS digest",
            "bigint(size(items)) AS size",
        )
    )
    members = sets.selectExpr("id", "explode(items) AS item")
    return _find_similar_with_duplicates(sets, members, threshold, 1, copy_block).drop(
        "shared"
    )
