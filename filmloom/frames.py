"""Helpers for building DataFrames and running Spark actions."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.range(1).select().to(schema).limit(0)


def create_literal_frame(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame whose rows are inlined in the query plan as literals."""
    structs, params = [], {}
    for index, row in enumerate(rows):
        structs.append(
            f"struct({', '.join(f':{name}_{index} AS {name}' for name in columns)})"
        )
        params |= {f"{name}_{index}": value for name, value in zip(columns, row)}
    return spark.sql(f"SELECT inline(array({', '.join(structs)}))", params)


def quoted(names: Iterable[str]) -> str:
    """Format names as comma-separated SQL string literals. The names must not need escaping."""
    return ", ".join(f"'{name}'" for name in names)


def null_safe_equals_sql(left: str, right: str, columns: Iterable[str]) -> str:
    """Build a null-safe SQL equality condition on the given columns of two aliased DataFrames."""
    return " AND ".join(f"{left}.{name} <=> {right}.{name}" for name in columns)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
