"""Filter rows by a set of ids, given as any DataFrame with an ``id`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from filmloom.frames import null_safe_equals_sql

# Maximum number of 64-bit words in a Bloom filter, so that it can always be broadcast.
SIEVE_WORDS = 1 << 18


def filter_by_keys(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches one of the ids."""
    return rows.join(
        ids.selectExpr("id AS _key"), expr(f"{column} = _key"), "left_semi"
    )


def exclude_by_keys(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows that `filter_by_keys` would drop."""
    return rows.join(
        ids.selectExpr("id AS _key"), expr(f"{column} = _key"), "left_anti"
    )


def _join_bloom_filter(
    rows: DataFrame, key: str, other_df: DataFrame, other_key: str, how: str
) -> DataFrame:
    """Join ``rows`` to a Bloom filter of ``other_df``'s keys; each key sets two bits of a word."""

    def word_index_sql(key_sql: str) -> str:
        return f"pmod(xxhash64({key_sql}), {SIEVE_WORDS})"

    def bitmask_sql(key_sql: str) -> str:
        return f"(shiftleft(1L, hash({key_sql})) | shiftleft(1L, shiftright(hash({key_sql}), 6)))"

    bloom_df = other_df.groupBy(expr(f"{word_index_sql(other_key)} AS _word")).agg(
        expr(f"bit_or({bitmask_sql(other_key)}) AS _bits")
    )
    might_contain = expr(
        f"{word_index_sql(key)} = _word AND ({bitmask_sql(key)} & ~_bits) = 0"
    )
    return rows.join(broadcast(bloom_df), might_contain, how)


def sifted(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return a superset of `filter_by_keys`, using a Bloom filter to avoid shuffling ``rows``.

    The false positive rate is low for up to a few million ids and grows beyond that.
    """
    return _join_bloom_filter(rows, column, ids, "id", "left_semi")


def looked_up(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Apply `filter_by_keys` to a large table, prefiltering with the Bloom filter in `sifted`."""
    return filter_by_keys(sifted(rows, column, ids), column, ids)


def anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    condition: str,
    wide: bool = False,
) -> DataFrame:
    """Return the rows with no match in ``other_df`` on both ``key`` and a SQL condition.

    The condition refers to the two sides as ``own`` and ``other``, and key comparison is null-safe.
    Rows that a Bloom filter rules out as matches bypass the join and its shuffle. If ``wide`` is
    set, the keys are joined first, so that few full rows are shuffled only to be dropped.
    """
    key_sql = ", ".join(key)
    join_condition = expr(
        f"{null_safe_equals_sql('own', 'other', key)} AND ({condition})"
    )

    def drop_matches(df: DataFrame) -> DataFrame:
        return df.alias("own").join(
            other_df.alias("other"), join_condition, "left_anti"
        )

    unmatched_df, candidates_df = (
        _join_bloom_filter(rows, key_sql, other_df, key_sql, how)
        for how in ("anti", "semi")
    )
    if wide:
        candidates_df = _join_bloom_filter(
            candidates_df, key_sql, drop_matches(candidates_df), key_sql, "semi"
        )
    return unmatched_df.union(drop_matches(candidates_df))
