"""Jobs that replay archived logs through the streams, with restarts, and return the results.

To run a stream on live files instead, use the ``follow`` command.
"""

from pyspark.sql import DataFrame, SparkSession

from filmloom.plans import job
from filmloom.scratch import scratch_folder
from filmloom.streaming.documents import ChangeSync, QueueLoad, UpsertSync
from filmloom.streaming.job import StreamJob
from filmloom.streaming.monitors import ChangeLag, EditBursts, UnnoticedLinkEdits
from filmloom.streaming.replay import replay
from filmloom.streaming.search import GenreFacet, SearchAlerts, TermStatistics


def _replay_stream(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    root = target or scratch_folder(spark, "stream")
    return replay(job_class.from_folder(spark, root, data_dir), data_dir)


@job
def sync_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill, stream timestamped film, person and genre upserts, and return the collections."""
    return _replay_stream(UpsertSync, spark, data_dir, target)


@job
def stream_sync_all_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill, stream all entity edits, link edits and deletes, and return the collections."""
    return _replay_stream(ChangeSync, spark, data_dir, target)


@job
def stream_bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate and upsert the load queue as a stream, and return the stored documents."""
    return _replay_stream(QueueLoad, spark, data_dir, target)


@job
def stream_genre_facet(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count movies per genre name before and after streaming genre link edits."""
    return _replay_stream(GenreFacet, spark, data_dir, target)


@job
def stream_term_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return title and description term statistics after streaming film edits and deletes."""
    return _replay_stream(TermStatistics, spark, data_dir, target)


@job
def stream_search_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit one alert per saved search and film with a matching edit in the stream."""
    return _replay_stream(SearchAlerts, spark, data_dir, target)


@job
def stream_change_lag(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report hourly change feed volume and the lag between ``modified`` and commit timestamps."""
    return _replay_stream(ChangeLag, spark, data_dir, target)


@job
def stream_edit_bursts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionise each row's rapid edits into bursts that need only one rebuild each."""
    return _replay_stream(EditBursts, spark, data_dir, target)


@job
def stream_unnoticed_link_edits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find link edits that polling would miss because they have no matching film edit."""
    return _replay_stream(UnnoticedLinkEdits, spark, data_dir, target)
