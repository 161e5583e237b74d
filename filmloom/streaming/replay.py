"""Replay archived logs through a streaming job to backfill history or test restarts."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from filmloom import files
from filmloom.frames import run_concurrently
from filmloom.sources.tables import read_table
from filmloom.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def _write_replay_batches(log_df: DataFrame, output_dir: str, num_batches: int) -> None:
    """Write a log as batches of contiguous row ranges from each file (rows are in arrival order)."""
    indexed_df = log_df.selectExpr("*", "_metadata.row_index AS position")
    max_rows = indexed_df.selectExpr("coalesce(max(position), 0) + 1").first()[0]
    batched_df = indexed_df.selectExpr(
        *log_df.columns, f"position * {num_batches} div {max_rows} AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(output_dir)


def replay(
    job: StreamJob, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the job's full input logs in ``deliveries`` batches and return its result.

    The query stops after each batch and resumes from its checkpoint for the next.
    """
    spark, run_id = job.spark, uuid4().hex
    staging_dir = f"{job.root}/waiting/{run_id}"
    input_dir = f"{job.root}/inbox"

    def stage_batches(log: str) -> None:
        _write_replay_batches(
            read_table(spark, data_dir, log), f"{staging_dir}/{log}", deliveries
        )

    run_concurrently(spark, [partial(stage_batches, log) for log in job.logs])
    for batch_index in range(deliveries):
        for log in job.logs:
            if files.exists(
                spark, batch_path := f"{staging_dir}/{log}/delivery={batch_index}"
            ):
                files.publish(
                    spark, batch_path, f"{input_dir}/{log}/{run_id}-{batch_index}"
                )
        job.follow(input_dir).awaitTermination()
    return job.result()
