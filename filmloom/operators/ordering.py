"""Ranking and row numbering that stay parallel when groups are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from filmloom.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Order, size: int, rank_col: str
) -> DataFrame:
    """Return the top ``size`` rows per group, numbered from 1 in ``rank_col``.

    Spark pushes the ``row_number`` limit into every map task, so each task shuffles at most
    ``size`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {size}")


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping one row with the highest ``sequence_col``."""
    return top_per_group(rows, key_cols, [desc(sequence_col)], 1, "_recency").drop(
        "_recency"
    )


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Number the rows of each group from 1. ``order`` must have no ties.

    A window would sort each group in a single task. Instead, rows are range-partitioned, numbered
    in parallel and materialized so that the partition boundaries cannot change. Each number is
    then offset by the group's row count in the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    running_count_expr = (
        f"sum(size) OVER (PARTITION BY {', '.join(group)} ORDER BY _range)"
    )
    offsets = materialize(
        partitioned.groupBy(*group, "_range")
        .agg(expr("count(*) AS size"), expr("max(_slot) AS last"))
        .selectExpr(*group, "_range", f"{running_count_expr} - last AS _shift")
    )
    with_offsets = partitioned.join(offsets, [*group, "_range"])
    return with_offsets.selectExpr(*rows.columns, f"_slot + _shift AS {name}")


def paginate(rows: DataFrame, group: str, order: Order, size: int) -> DataFrame:
    """Split each group into pages of ``size`` rows, adding 1-based ``page_no`` and ``page_row``."""
    if size < 1:
        raise ValueError("A page holds at least one row.")
    return number_rows(rows, [group], order, "_position").selectExpr(
        *rows.columns,
        f"(_position - 1) div {size} + 1 AS page_no",
        f"int((_position - 1) % {size} + 1) AS page_row",
    )
