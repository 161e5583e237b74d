"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.plans.sql import build_statement
from filmloom.schemas import TABLE_SCHEMAS
from filmloom.session import local_session


def create_test_session(checkpoint_dir: str) -> SparkSession:
    """Create a local SparkSession tuned for fast JVM startup, since test inputs are small."""
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    )
    return local_session(
        settings={
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={checkpoint_dir}",
            "spark.sql.shuffle.partitions": "8",
            # Keep this limit high so Spark does not evict stages before tests read their metrics.
            "spark.ui.retainedStages": "1000000",
        }
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL statement in DuckDB and return its rows."""
    return connect(data_dir).sql(build_statement(name)).to_arrow_table().to_pylist()


def table(data_dir: str, name: str) -> list[dict]:
    """Read an input table from Parquet as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _arrow_table(schema: StructType, data: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in data
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_rows(path: Path, name: str, data: Iterable[tuple | dict]) -> None:
    """Write a Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(TABLE_SCHEMAS[name], data), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written with no rows."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def frame(spark: SparkSession, schema: str, data: Iterable[tuple | dict]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id string, n int"``."""
    return spark.createDataFrame(_arrow_table(StructType.fromDDL(schema), data))


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or sorted values if only one is named."""
    records = [tuple(row[name] for name in columns or row) for row in rows(df)]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records


def by_id(df: DataFrame, key: str = "id") -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    records = rows(df)
    rows_by_key = {row[key]: row for row in records}
    assert len(rows_by_key) == len(records), f"{key} is not unique"
    return rows_by_key


def _sort_key(row: dict) -> tuple:
    normalized = [
        v.astimezone(UTC) if isinstance(v, datetime) else v for v in row.values()
    ]
    return repr([v for v in normalized if not isinstance(v, float)]), repr(normalized)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual, expected = (
        sorted(rows(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
