"""Utilities for handling data skew caused by hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue
from filmloom.keys import filter_by_keys, exclude_by_keys
from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.scratch import materialize_with_count

# Maximum number of rows per key to collect or sort in a single task.
HOT_KEY_THRESHOLD = 10_000


def find_hot_keys(
    df: DataFrame, key_column: str, threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame | None:
    """Return ``(id, count)`` for keys with more than ``threshold`` rows, or None if none exist."""
    keys = df.selectExpr(f"{key_column} AS id").filter("id IS NOT NULL")
    counts = pack_keys(keys).groupBy("id").count()
    hot_keys, hot_key_count = materialize_with_count(
        unpack_keys(counts.filter(f"count > {threshold}"))
    )
    return hot_keys if hot_key_count else None


def split_skewed_credits(
    catalogue: Catalogue, key_column: str, threshold: int = HOT_KEY_THRESHOLD
) -> tuple[Catalogue, Catalogue | None]:
    """Split the credits into two catalogues, one for regular keys and one for hot keys.

    The first is safe to group by ``key_column``. The second, which is None if there are no hot
    keys, needs a plan that never shuffles all of a key's rows into one partition.
    """
    credits = catalogue.person_film_work
    hot_keys = find_hot_keys(credits, key_column, threshold)
    if hot_keys is None:
        return catalogue, None
    return (
        catalogue.replacing(
            person_film_work=exclude_by_keys(credits, key_column, hot_keys)
        ),
        catalogue.replacing(
            person_film_work=filter_by_keys(credits, key_column, hot_keys)
        ),
    )


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Repeat each row by its count, which must be positive. Large counts are split across tasks."""
    data_columns = [name for name in df.columns if name != count_column]
    return (
        df.withColumn(
            "_start", expr(f"explode(sequence(0L, {count_column} - 1, {chunk}))")
        )
        .repartition(*data_columns, "_start")
        .withColumn(
            "_copy",
            expr(f"explode(sequence(1L, least({count_column} - _start, {chunk})))"),
        )
        .select(data_columns)
    )
