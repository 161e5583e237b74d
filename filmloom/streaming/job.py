"""File source reader and micro-batch base class shared by all streaming jobs.

No job sets a watermark, because log rows can arrive arbitrarily late. Spark commits a batch only
after its writes finish, and replays it after a crash. Each job makes replays safe, either by using
idempotent writes or by deriving its table versions from the batch ID.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmloom.schemas import TABLE_SCHEMAS
from filmloom.scratch import scratch_scope
from filmloom.session import apply_defaults

# By default Spark skips a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_log_stream(
    spark: SparkSession, folder: str, log_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read a log as a stream of the Parquet files arriving at any depth under ``folder``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[log_name])
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(f"{folder}/*")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    # Names of the input logs, in the order `start` expects them.
    logs: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark, self.root = spark, root

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        """Create the job, reading any initial tables it needs from ``data_dir``."""
        return cls(spark, root)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply a micro-batch as ``version``. The first batch is 1, as 0 is the initial state."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its tables."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint; stop when caught up, or trigger every ``interval`` if set."""

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id + 1)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .foreachBatch(apply_batch)
            .start()
        )

    def follow(
        self,
        input_dir: str,
        interval: str | None = None,
        max_batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start the query, streaming each log's files from ``<input_dir>/<log>``."""
        streams = [
            read_log_stream(self.spark, f"{input_dir}/{log}", log, max_batch_bytes)
            for log in self.logs
        ]
        return self.start(*streams, interval=interval)
