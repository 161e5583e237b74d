"""Streams give one result whatever the arrival order, repeats, batch boundaries and crashes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from filmloom.session import CLUSTER_DEFAULTS
from filmloom.sources.tables import read_analyzer, read_table
from filmloom.streaming.documents import ChangeSync, QueueLoad, UpsertSync
from filmloom.streaming.job import StreamJob
from filmloom.streaming.monitors import ChangeLag, EditBursts, UnnoticedLinkEdits
from filmloom.streaming.replay import replay
from filmloom.streaming.search import GenreFacet, SearchAlerts, TermStatistics
from tests.small_catalogue import T1, TABLES, at, entity_change, link_change
from tests.support import (
    assert_same_rows,
    rows,
    settings,
    run_reference_sql,
    write_rows,
    write_tables,
)

REFERENCE_STATEMENTS = {
    ChangeSync: "sync_backfill_after_changes",
    UpsertSync: "sync_backfill_after_upserts",
    QueueLoad: "bulk_load",
    GenreFacet: "stream_genre_facet",
    TermStatistics: "stream_term_stats",
    SearchAlerts: "stream_search_alerts",
    ChangeLag: "stream_change_lag",
    EditBursts: "stream_edit_bursts",
    UnnoticedLinkEdits: "stream_unnoticed_link_edits",
}


def _process_available(job: StreamJob, inbox: Path) -> None:
    job.follow(str(inbox)).awaitTermination()


def _run_with_redelivery_and_crash(new_job, inbox: Path) -> list[dict]:
    """Every second row arrives first and then all rows; that batch dies after its writes."""
    job = new_job()
    for log in job.logs:
        write_rows(inbox / log / "early.parquet", log, TABLES[log][1::2])
    _process_available(job, inbox)

    for log in job.logs:
        write_rows(inbox / log / "late.parquet", log, TABLES[log][::-1] * 2)

    def apply_and_die(batch, version, apply=job.apply):
        apply(batch, version)
        raise OSError("died before recording progress")

    job.apply = apply_and_die
    with pytest.raises(StreamingQueryException, match="died before recording progress"):
        _process_available(job, inbox)

    restarted = new_job()
    _process_available(restarted, inbox)
    return rows(restarted.result())


@pytest.fixture(scope="module")
def results(spark, small, small_dir, tmp_path_factory):
    analyzer = read_analyzer(spark, small_dir)
    arguments = dict.fromkeys([ChangeSync, UpsertSync, GenreFacet], [small]) | {
        TermStatistics: [small.film_work, analyzer],
        SearchAlerts: [read_table(spark, small_dir, "search_requests"), analyzer],
    }

    def ride(kind, folder):
        root = str(folder / "job")
        return _run_with_redelivery_and_crash(
            lambda: kind(spark, root, *arguments.get(kind, [])), folder / "inbox"
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            k: pool.submit(ride, k, tmp_path_factory.mktemp(k.__name__))
            for k in REFERENCE_STATEMENTS
        }


@pytest.mark.parametrize("kind", REFERENCE_STATEMENTS, ids=lambda kind: kind.__name__)
def test_late_rows_repeats_and_a_replayed_batch_do_no_harm(results, small_dir, kind):
    expected = run_reference_sql(small_dir, REFERENCE_STATEMENTS[kind])
    assert expected
    assert_same_rows(results[kind].result(), expected)


def test_a_late_edit_joins_two_bursts(spark, tmp_path, target):
    first, bridge, last = TABLES["entity_changes"][:3]
    job = EditBursts(spark, target)
    for name, edits, sizes in (
        ("ends", [first, last], [1, 1]),
        ("bridge", [bridge], [3]),
    ):
        write_rows(
            tmp_path / "entity_changes" / f"{name}.parquet", "entity_changes", edits
        )
        _process_available(job, tmp_path)
        assert [burst["changes"] for burst in rows(job.result())] == sizes


def test_state_can_live_outside_the_heap(spark, small_dir, target):
    with settings(spark, CLUSTER_DEFAULTS):
        hours = replay(ChangeLag(spark, target), small_dir, deliveries=2)
    assert list(Path(target).rglob("*.changelog"))
    assert_same_rows(hours, run_reference_sql(small_dir, "stream_change_lag"))


def _records_read(spark, action) -> int:
    """The rows that the tasks of an action take from files."""
    context, group = spark.sparkContext, uuid4().hex
    context.setJobGroup(group, "measured")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    metrics = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(metrics.lastStageAttempt(stage).inputRecords() for stage in stages)


@pytest.mark.parametrize("kind", [ChangeSync, GenreFacet, TermStatistics])
def test_one_edit_reads_a_small_share_however_many_came_before(
    spark, tmp_path, target, kind
):
    size = 2_000
    folder = write_tables(
        tmp_path / "catalogue",
        film_work=[(f"f{n}", "Title", None, None, T1) for n in range(size)],
        person=[(f"p{n}", "Name", T1) for n in range(size)],
        person_film_work=[(f"f{n}", f"p{n}", "actor") for n in range(size)],
        genre_film_work=[(f"f{n}", "g") for n in range(size)],
    )
    job = kind.from_folder(spark, target, folder)

    def cost(version, films):
        changes = [(version * size + n, f"f{n}") for n in range(films)]
        logs = write_tables(
            tmp_path / str(version),
            entity_changes=[
                entity_change(n, at(0), "film_work", key, title="New")
                for n, key in changes
            ],
            link_changes=[
                link_change(n, at(0), "insert", key, genre_id="h") for n, key in changes
            ],
        )
        batch = job.prepare(*(read_table(spark, logs, log) for log in job.logs))
        return _records_read(spark, lambda: job.apply(batch, version))

    early = cost(1, 1)
    _ = cost(2, size // 4)
    late = cost(3, 1)
    assert 0 < early < 0.15 * 4 * size
    assert late < 1.4 * early
