"""Tests for the polling sync: change detection, cursor advancement and failure recovery."""

from dataclasses import dataclass
from pathlib import Path

import pytest

from filmloom.first_load import InitialLoad
from filmloom.functions.strict import SchemaValidationError
from filmloom.operators.documents import build_movies, summarise_collections
from filmloom.plans.changes import sync_all_changes, sync_drift_audit
from filmloom.plans.sync import (
    extract_sync_input,
    sync_backfill,
    sync_cycle,
    sync_genres,
)
from filmloom.schemas import COLLECTIONS
from filmloom.sinks.collections import DocumentStore
from filmloom.sinks.cursors import CursorStore
from filmloom.sources.tables import read_catalogue, read_table
from filmloom.sync import Sync, run_service
from tests.small_catalogue import T2, T3, T4
from tests.support import assert_same_rows, run_reference_sql, values, write_tables

CAUGHT_UP_STATE = [
    ("genre_index_modified", T3),
    ("movies_index_modified_filmwork", T4),
    ("movies_index_modified_genre", T3),
    ("movies_index_modified_person", T3),
    ("person_index_modified", T3),
]


def _read_saved_cursors(cursors):
    return values(cursors.table.read(), "state_key", "modified")


@pytest.fixture
def sync(spark, small_dir, target):
    state_df = read_table(spark, small_dir, "sync_state")
    return Sync(
        DocumentStore(spark, target), CursorStore(spark, f"{target}/cursors", state_df)
    )


@dataclass(frozen=True)
class FailingStore(DocumentStore):
    """Document store that raises KeyboardInterrupt after upserting the `dies_after` collection."""

    dies_after: str = ""

    def upsert(self, index_name, documents):
        super().upsert(index_name, documents)
        if index_name == self.dies_after:
            raise KeyboardInterrupt


def test_cycle_loads_changes_and_rerun_is_noop(sync, small):
    for _ in range(2):
        sync.run_cycle(small)
        assert [sync.sink.table(name).version() for name in COLLECTIONS] == [0, 0, 0]
        assert _read_saved_cursors(sync.cursors) == CAUGHT_UP_STATE
    assert values(summarise_collections(sync.sink.read_all()), "id") == [
        "f1",
        "f2",
        "f4",
        "g2",
        "p3",
        "p5",
    ]
    assert_same_rows(
        sync.sink.documents("movies"), build_movies(small).filter("id != 'f3'")
    )


def test_recovers_from_interruption_before_each_cursor_save(
    spark, sync, small, small_dir, target
):
    for num_saved, index_name in enumerate(COLLECTIONS):
        with pytest.raises(KeyboardInterrupt):
            Sync(
                FailingStore(spark, target, dies_after=index_name), sync.cursors
            ).run_cycle(small)
        positions = sync.cursors.load().positions
        pending = {
            cursor.index_name
            for cursor in positions
            if positions[cursor] == _to_micros(T2)
        }
        assert pending == set(COLLECTIONS[num_saved:])
    sync.run_cycle(small)
    assert _read_saved_cursors(sync.cursors) == CAUGHT_UP_STATE
    assert_same_rows(
        summarise_collections(sync.sink.read_all()),
        run_reference_sql(small_dir, "sync_resume"),
    )


def _to_micros(dt):
    return int(dt.timestamp()) * 1_000_000


def test_cursors_do_not_advance_when_schema_validation_fails(sync, small):
    extra_column_sync = Sync(
        sync.sink, sync.cursors, {"genre": lambda df: df.selectExpr("*", "1 AS tag")}
    )
    with pytest.raises(SchemaValidationError):
        extra_column_sync.run_cycle(small, ["genre"])
    assert sync.cursors.table.version() is None


def test_syncing_one_collection_leaves_other_cursors_unchanged(
    spark, sync, small_dir, target
):
    assert values(sync_genres(spark, small_dir, target)) == [("g2", "Sci-Fi")]
    assert values(sync_genres(spark, small_dir, target)) == []
    assert [modified for _, modified in _read_saved_cursors(sync.cursors)] == [
        T3,
        T2,
        T2,
        T2,
        T2,
    ]


def test_lookback_loads_backdated_rows_without_moving_cursors_back(sync, small):
    without_latest = small.replacing(genre=small.genre.filter("id != 'g2'"))
    Sync(sync.sink, sync.cursors, rewind_minutes=24 * 60 + 1).run_cycle(
        without_latest, ["genre"]
    )
    assert values(sync.sink.documents("genre"), "id") == ["g1", "g3"]
    assert {modified for _, modified in _read_saved_cursors(sync.cursors)} == {T2}


def test_backfill_is_idempotent(spark, sync, small_dir, target):
    for _ in range(2):
        stored_df = sync_backfill(spark, small_dir, target)
        assert_same_rows(stored_df, run_reference_sql(small_dir, "sync_backfill"))
        assert _read_saved_cursors(sync.cursors) == CAUGHT_UP_STATE


def test_empty_catalogue_produces_empty_collections(spark, tmp_path, target):
    empty_catalogue = read_catalogue(spark, write_tables(tmp_path / "empty"))
    run_service(spark, lambda: empty_catalogue, target, f"{target}/cursors", cycles=1)
    assert {path.parent.name for path in Path(target).glob("*/_schema.json")} == set(
        COLLECTIONS
    )
    assert values(summarise_collections(DocumentStore(spark, target).read_all())) == []


def test_change_log_sync_repairs_polling_drift(spark, small_dir, target):
    sync_cycle(spark, small_dir, target, batch_size=2)
    assert values(sync_drift_audit(spark, small_dir)) == [
        ("genre", "g2", "stale", "name"),
        ("movies", "f1", "stale", "actors,actors_names,genre"),
        ("movies", "f3", "orphaned", None),
        ("movies", "f4", "stale", "genre"),
        ("movies", "f7", "missing", None),
        ("person", "p1", "stale", "films"),
        ("person", "p5", "orphaned", None),
    ]
    repaired_ids = values(sync_all_changes(spark, small_dir, target), "id")
    assert repaired_ids == ["f1", "f3", "f4", "f7", "g2", "p1", "p5"]
    assert values(sync_drift_audit(spark, small_dir, polled=target)) == []


def test_drift_audit_detects_corrupted_document(spark, small_dir, target):
    sync_all_changes(spark, small_dir, target)
    store = DocumentStore(spark, target)
    store.upsert("movies", store.documents("movies").filter("id = 'f2'").drop("title"))
    assert values(sync_drift_audit(spark, small_dir, target)) == [
        ("movies", "f2", "stale", "title")
    ]


def test_sync_from_extract_matches_sync_from_source(
    spark, random_dir, tmp_path, target
):
    extract_sync_input(spark, random_dir, extract_dir := str(tmp_path / "extract"))
    cursors = CursorStore(
        spark, f"{target}/cursors", read_table(spark, random_dir, "sync_state")
    )
    Sync(store := DocumentStore(spark, target), cursors).run_cycle(
        read_catalogue(spark, extract_dir)
    )
    assert_same_rows(
        summarise_collections(store.read_all()),
        run_reference_sql(random_dir, "sync_resume"),
    )
    expected = [
        (row["state_key"], row["new_cursor"])
        for row in run_reference_sql(random_dir, "sync_cursors")
    ]
    assert _read_saved_cursors(cursors) == sorted(expected)


def test_resumed_initial_load_skips_completed_parts(spark, small, small_dir, target):
    store = DocumentStore(spark, target)
    cursors = CursorStore(spark, f"{target}/cursors")
    parts_seen = []

    def fail_on_second_part(movies_df):
        parts_seen.append(values(movies_df, "id"))
        if len(parts_seen) == 2:
            raise KeyboardInterrupt
        return movies_df

    transforms = {"movies": fail_on_second_part}
    with pytest.raises(KeyboardInterrupt):
        InitialLoad(store, cursors, 2, transforms).run(small)
    run_service(
        spark,
        lambda: small,
        store,
        cursors.table.path,
        cycles=1,
        transforms=transforms,
        first_load_parts=2,
    )
    assert parts_seen == [["f1", "f2", "f3"], ["f4"], ["f4"]]
    assert_same_rows(
        summarise_collections(store.read_all()),
        run_reference_sql(small_dir, "sync_backfill"),
    )
    assert _read_saved_cursors(cursors) == CAUGHT_UP_STATE
