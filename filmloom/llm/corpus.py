"""Corpus table reading and DataFrame helpers shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from filmloom.scratch import materialize, scratch_scope
from filmloom.session import apply_defaults, get_shuffle_partitions

# Limit batches by bytes as well as rows to bound Python worker memory.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for long texts and read ``<folder>/<name>.parquet``."""
    apply_defaults(spark, _BATCH_SETTINGS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def leaving_no_files(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block, and its scratch tables on exit."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def sanitize_text(text: Column | str = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def filter_with_doc_id(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` to long and drop rows where it is null."""
    return docs.withColumn("doc_id", col("doc_id").cast("long")).filter(
        "doc_id IS NOT NULL"
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping null ids and treating null text as empty."""
    return filter_with_doc_id(docs).select("doc_id", sanitize_text().alias("text"))


def sample_labels(labels: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``(doc_id, label, draw)`` by a hash of the id.

    Labels other than 0 and 1 are ignored, and 1 takes precedence if a document has both. ``draw``
    is a zero-based row number within each class, so ``draw % k`` gives k stratified folds.
    """
    valid_labels = (
        filter_with_doc_id(labels)
        .select("doc_id", col("label").try_cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(filter_with_doc_id(docs).select("doc_id"), "doc_id", "left_semi")
    )
    hash_order = [xxhash64("doc_id"), col("doc_id")]
    rank_in_class = (
        row_number().over(Window.partitionBy("label").orderBy(*hash_order)) - 1
    )
    return materialize(
        valid_labels.orderBy(*hash_order).limit(size).withColumn("draw", rank_in_class)
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table unique on ``key``, salting hot keys across all tasks.

    Lookup rows are replicated only for the salts that actually occur with their key, so rare keys
    add no overhead.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def exclusive_running_sum(
    size: str, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> Column:
    """Sum ``size`` over the preceding rows. Meant for tables with a few rows per task or file."""
    window = Window.partitionBy(*within or [lit(0)]).orderBy(*order_by)
    return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        size
    )
