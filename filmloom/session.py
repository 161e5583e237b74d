"""Spark session configuration and tuning defaults for the jobs."""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Required for correctness. Spark 4.1 may plan a union of shuffle joins as already partitioned
    # but run it unpartitioned on shuffle reuse, splitting downstream groups across partitions.
    "spark.sql.unionOutputPartitioning": "false",
    # Split skewed join partitions at lower thresholds, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join over sort-merge when all partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Apply window group limits map-side even above Spark's default of 1,000 rows per group.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Most aggregations here have more groups than fit in Spark's first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Link and text data compress well, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

LOCAL_DEFAULTS = {
    # Local datasets are small, so use a lower skew threshold and smaller target partitions.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

CLUSTER_DEFAULTS = {
    # Streaming queries keep every change id in state, which would exceed the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_HASH_PARTITIONS = "spark.filmloom.hashPartitions"
_FEW_HASHES, _MANY_HASHES = 16, 1_024

# Tracks the settings applied by this library, to distinguish them from user overrides.
_APPLIED_DEFAULTS = "spark.filmloom.appliedDefaults"

# Tasks stay at minimum size up to the usual task count. Beyond it, size grows first, then count.
_USUAL_TASKS, _WIDEST = 2_048, 16_384
_SMALLEST_TASK, _LARGEST_TASK = 16 << 20, 64 << 20
_SHUFFLE_EXPANSION_FACTOR = 4

# A split of stored documents this size expands to about 300 MB of postings in task memory.
_SMALL_SPLIT = 8 << 20

# Initial shuffle partitions on a cluster when input size is unknown. AQE coalesces small ones.
WIDE_SHUFFLE_SETTINGS = {_INITIAL_PARTITIONS: str(_WIDEST)}

CATALOGUE_DEFAULTS = {
    # The catalogue is mostly hex keys, which Zstandard compresses by half and Snappy not at all.
    "spark.sql.parquet.compression.codec": "zstd",
    # To compute range boundaries, Spark samples three times this many rows per partition.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_hash_partitions(spark: SparkSession, sharded: bool = False) -> int:
    """Return the hash partition count for a new table, from ``spark.filmloom.hashPartitions``."""
    default = _FEW_HASHES if is_local_mode(spark) else _MANY_HASHES
    num_partitions = int(spark.conf.get(_HASH_PARTITIONS, str(default)))
    return min(num_partitions, _FEW_HASHES) if sharded else num_partitions


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_SHUFFLE_PARTITIONS)
    )


def default_settings(spark: SparkSession) -> dict[str, str]:
    """Return local or cluster defaults. A user-set shuffle partition count is never overridden."""
    if is_local_mode(spark):
        cores = spark.sparkContext.defaultParallelism
        return JOB_DEFAULTS | LOCAL_DEFAULTS | {_SHUFFLE_PARTITIONS: str(cores)}
    has_partition_override = spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None
    return (
        JOB_DEFAULTS
        | CLUSTER_DEFAULTS
        | ({} if has_partition_override else WIDE_SHUFFLE_SETTINGS)
    )


def settings_for_input_size(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Derive a cluster job's task size and shuffle and hash partition counts from its input size.

    Each task compresses one shuffle block per partition. With far too many partitions for the
    data, each block holds only a row or two and compresses poorly.
    """
    shuffle_bytes = _SHUFFLE_EXPANSION_FACTOR * input_bytes
    task_bytes = min(max(shuffle_bytes // _USUAL_TASKS, _SMALLEST_TASK), _LARGEST_TASK)
    num_partitions = max(
        min(shuffle_bytes // task_bytes, _WIDEST),
        2 * spark.sparkContext.defaultParallelism,
    )
    has_partition_override = spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None
    return {
        _SPLIT_BYTES: str(task_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        _HASH_PARTITIONS: str(
            min(max(input_bytes // task_bytes, _FEW_HASHES), _MANY_HASHES)
        ),
    } | ({} if has_partition_override else {_INITIAL_PARTITIONS: str(num_partitions)})


def apply_defaults(
    spark: SparkSession, job_settings: Mapping[str, str] | None = None
) -> None:
    """Apply the defaults and ``job_settings`` to the session without overriding user-set values.

    ``job_settings`` replace those applied by a previous job.
    """
    desired = default_settings(spark) | dict(job_settings or {})
    applied = json.loads(spark.conf.get(_APPLIED_DEFAULTS, "{}"))
    for key in applied | desired:
        current = spark.conf.get(key, None)
        if current is not None and (
            job_settings is None or current != applied.get(key)
        ):
            continue
        if key in desired:
            spark.conf.set(key, desired[key])
            applied[key] = desired[key]
        else:
            spark.conf.unset(key)
            del applied[key]
    spark.conf.set(_APPLIED_DEFAULTS, json.dumps(applied))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, for stages that emit many rows per input row."""
    original_value = spark.conf.get(_SPLIT_BYTES, None)
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_BYTES).lower()
    ).groups()
    current_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    spark.conf.set(_SPLIT_BYTES, str(min(current_bytes, _SMALL_SPLIT)))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_SPLIT_BYTES)
        else:
            spark.conf.set(_SPLIT_BYTES, original_value)


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local SparkSession tuned for running many short jobs."""
    local_settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "4m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores or '*'}]").appName("filmloom")
    spark = builder.config(map=local_settings | dict(settings or {})).getOrCreate()
    apply_defaults(spark)
    return spark
