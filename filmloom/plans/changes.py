"""Change log (CDC) jobs. The logs capture deletes, link changes and late rows that polling misses."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from filmloom.frames import run_concurrently, union_all
from filmloom.functions.values import MINUTE
from filmloom.keys import filter_by_keys, sifted
from filmloom.operators import changelog
from filmloom.operators.differences import diff_documents
from filmloom.operators.documents import summarise_collections
from filmloom.operators.drift import measure_drift
from filmloom.operators.history import (
    build_film_versions,
    find_missed_upserts,
    simulate_upsert_polling,
)
from filmloom.operators.snapshots import build_daily_movie_versions
from filmloom.plans import job
from filmloom.plans.sync import sync_cycle
from filmloom.schemas import COLLECTIONS, ENTITY_TABLES, LINK_TABLES
from filmloom.scratch import materialize, scratch_folder, write_table
from filmloom.sinks.catalogue_files import union_tables, write_catalogue
from filmloom.sinks.collections import DocumentStore
from filmloom.sources.tables import read_catalogue, read_change_set, read_table


def _write_merged(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    changes: DataFrame,
    tables: Sequence[str],
) -> DataFrame:
    """Write the tables with net changes applied, and return their rows tagged by ``table_name``."""
    target = target or scratch_folder(spark, "merged")
    change_set = changelog.ChangeSet(changelog.split_by_table(changes, tables))
    merged = change_set.applied_to(read_catalogue(spark, data_dir))
    return union_tables(write_catalogue(merged, target, tables))


@job
def merge_entity_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the film, person and genre tables with the change log applied, and return their rows."""
    change_log = read_table(spark, data_dir, "entity_changes")
    join_keys = ["table_name", "id"]
    changes = materialize(changelog.net_entity_changes(change_log))
    value_columns = ["title", "description", "rating", "full_name", "name", "modified"]
    return (
        _write_merged(spark, data_dir, target, changes, ENTITY_TABLES)
        .join(changes.select(*join_keys, "change_id"), join_keys, "left")
        .select(*join_keys, *value_columns, "change_id")
    )


@job
def merge_link_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both link tables with the change log applied, and return the row count per link."""
    changes = materialize(
        changelog.net_link_changes(read_table(spark, data_dir, "link_changes"))
    )
    return (
        _write_merged(spark, data_dir, target, changes, list(LINK_TABLES))
        .groupBy("table_name", "film_work_id", "person_id", "genre_id", "role")
        .agg(expr("count(*) AS copies"))
    )


@job
def sync_all_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply all logged changes to the collections, and return the actions taken.

    Only affected documents are rebuilt, and only those that differ are written. An empty
    ``target`` is backfilled first; one maintained by polling has its drift corrected.
    """
    base_catalogue = read_catalogue(spark, data_dir)
    store = DocumentStore(spark, target or scratch_folder(spark, "sync"))
    tasks = [
        partial(store.filled, base_catalogue),
        partial(read_change_set, spark, data_dir),
    ]
    _, changes = run_concurrently(spark, tasks)
    affected_ids = changelog.find_affected_documents(
        base_catalogue.rows_with, changes.tables
    )

    def sync_collection(index_name: str) -> tuple[DataFrame, DataFrame]:
        old_documents = sifted(store.read(index_name), "id", affected_ids[index_name])
        new_documents = materialize(
            changes.rebuild(base_catalogue, index_name, affected_ids[index_name])
        )
        differences = diff_documents(old_documents, new_documents, index_name).select(
            "id", "action"
        )
        actions = materialize(
            filter_by_keys(differences, "id", affected_ids[index_name])
        )
        deletes = actions.filter("action = 'delete'")
        written = store.upsert(
            index_name, filter_by_keys(new_documents, "id", actions), replacing=deletes
        )
        return written, actions.withColumn("index_name", lit(index_name))

    written, actions = zip(
        *run_concurrently(
            spark, [partial(sync_collection, name) for name in COLLECTIONS]
        )
    )
    documents = summarise_collections(dict(zip(COLLECTIONS, written)))
    return documents.join(union_all(actions), ["index_name", "id"], "right")


@job
def sync_drift_audit(
    spark: SparkSession, data_dir: str, polled: str | None = None
) -> DataFrame:
    """Find documents that polling leaves missing, orphaned or stale after the logged changes.

    The collections stored in ``polled`` are compared with a full rebuild. If ``polled`` is None,
    `sync_cycle` runs first and its output is audited.
    """
    if polled is None:
        polled = scratch_folder(spark, "polled")
        sync_cycle(spark, data_dir, polled)
    updated_catalogue = read_change_set(spark, data_dir).applied_to(
        read_catalogue(spark, data_dir)
    )
    return measure_drift(DocumentStore(spark, polled).read_all(), updated_catalogue)


def _get_hourly_polled_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    change_log = read_table(spark, data_dir, "entity_changes")
    return simulate_upsert_polling(read_catalogue(spark, data_dir), change_log)


@job
def sync_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that hourly polling misses because the cursor is past their modified time."""
    return find_missed_upserts(_get_hourly_polled_upserts(spark, data_dir))


@job
def sync_rewind_gains(
    spark: SparkSession,
    data_dir: str,
    minutes: Sequence[int] = (0, 1, 60, 1_440, 10_080, 43_200),
) -> DataFrame:
    """Count the changes hourly polling would capture with each lookback window in ``minutes``.

    Document loads are idempotent, so rewinding the cursor is a cheap way to capture backdated rows.
    Use this report to size the lookback window; no window captures ``undated`` changes.
    """
    lag_micros = "unix_micros(cursor_at) - unix_micros(modified)"
    is_captured = f"modified IS NOT NULL AND ({lag_micros} < rewind_minutes * {MINUTE}L) IS NOT FALSE"
    return (
        _get_hourly_polled_upserts(spark, data_dir)
        .select("change_id", "table_name", "modified", "cursor_at")
        .distinct()
        .withColumn("rewind_minutes", explode(lit(list(minutes))))
        .groupBy("table_name", "rewind_minutes")
        .agg(
            expr("count(*) AS edits"),
            expr(f"count_if({is_captured}) AS seen"),
            expr("count_if(modified IS NULL) AS undated"),
        )
    )


@job
def film_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the version history of each film's title, description and rating."""
    films, change_log = (
        read_table(spark, data_dir, name) for name in ("film_work", "entity_changes")
    )
    return write_table(
        build_film_versions(films, change_log),
        target or scratch_folder(spark, "history"),
    )


@job
def movie_daily_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the end-of-day version history of every movie document."""
    change_logs = [
        read_table(spark, data_dir, name) for name in ("entity_changes", "link_changes")
    ]
    versions = build_daily_movie_versions(read_catalogue(spark, data_dir), *change_logs)
    return write_table(versions, target or scratch_folder(spark, "snapshots"))
