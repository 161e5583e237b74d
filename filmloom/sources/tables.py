"""Input tables stored as ``<folder>/<name>.parquet``, read with their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmloom.catalogue import Catalogue
from filmloom.functions.analysis import Analyzer
from filmloom.operators.changelog import ChangeSet
from filmloom.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_catalogue(spark: SparkSession, folder: str) -> Catalogue:
    """Read the five catalogue tables."""
    return Catalogue(partial(read_table, spark, folder))


def read_change_set(spark: SparkSession, folder: str) -> ChangeSet:
    """Read the entity and link change logs and return their net changes."""
    return ChangeSet.from_logs(
        read_table(spark, folder, "entity_changes"),
        read_table(spark, folder, "link_changes"),
    )


def read_analyzer(spark: SparkSession, folder: str) -> Analyzer:
    """Build a text analyzer from the stop words table in ``folder``."""
    return Analyzer.from_table(read_table(spark, folder, "stop_words"))
