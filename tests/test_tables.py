"""Tests for appends, upserts and counters on Parquet-backed tables."""

import random
from pathlib import Path

import pytest

from filmloom.schemas import LONG, TEXT, record
from filmloom.scratch import materialize, scratch_scope
from filmloom.sinks import tables
from filmloom.sinks.tables import (
    AppendTable,
    CounterTable,
    KeyedTable,
    SchemaMismatchError,
)
from tests.support import frame, values

SCHEMA = record(key=TEXT, n=LONG)


@pytest.fixture
def rows_of(spark):
    return lambda *rows: frame(spark, "key string, n bigint", rows)


@pytest.fixture
def keyed(spark, target):
    return KeyedTable(spark, target, SCHEMA, ["key"])


def test_upserts_and_deletes_match_dict_semantics(keyed, rows_of, monkeypatch):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    rng, expected, keys = random.Random(0), {}, [None, *"abcde"]
    for step in range(12):
        upserts, deleted_keys = dict.fromkeys(rng.sample(keys, 2), step), rng.sample(
            keys, 2
        )
        keyed.upsert(
            rows_of(*upserts.items()),
            replacing=rows_of(*((key, 0) for key in deleted_keys)),
        )
        expected = {
            key: n for key, n in expected.items() if key not in deleted_keys
        } | upserts
        assert dict(values(keyed.read())) == expected
    assert len({Path(path).parent for path in keyed.read().inputFiles()}) == 4
    keyed.compact()
    assert len({Path(path).parent for path in keyed.read().inputFiles()}) == 1
    assert dict(values(keyed.read())) == expected


def test_failed_write_leaves_table_unchanged(keyed, rows_of):
    keyed.upsert(rows_of(("a", 1)))
    failing_df = keyed.read().selectExpr(
        "key", "if(n = 1, raise_error('lost'), n) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        keyed.upsert(failing_df)
    assert (keyed.version(), values(keyed.read())) == (0, [("a", 1)])


def test_snapshot_remains_readable_after_overwrite(keyed, rows_of):
    keyed.upsert(rows_of(("a", 1)))
    snapshot_df = keyed.read()
    keyed.replace(rows_of(("b", 2)))
    assert values(snapshot_df) == values(keyed.read(0)) == [("a", 1)]
    assert values(keyed.read()) == [("b", 2)]
    assert len(keyed.unused_folders()) == 1


def test_retention_limits_directory_count_and_preserves_other_runs(
    spark, target, rows_of, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 3)
    monkeypatch.setattr(tables, "KEPT_VERSIONS", 2)
    state = AppendTable(spark, f"{target}/state", SCHEMA)
    counters = CounterTable(spark, f"{target}/counters", SCHEMA, ["key"])
    rows_of(("earlier run", 0)).write.parquet(
        previous_run_dir := f"{state.path}/00000000-0-0-earlier"
    )
    for step in range(30):
        state.replace(rows_of(("step", step)))
        counters.add(rows_of(("steps", 1)))
        assert len(list(Path(state.path).iterdir())) <= 4
        assert len(list(Path(counters.path).iterdir())) <= 13
    assert values(counters.read()) == [("steps", 30)]
    assert values(counters.read(27)) == [("steps", 28)]
    assert Path(previous_run_dir).exists()
    with pytest.raises(LookupError):
        counters.read(26)


def test_hash_partitioned_table_prunes_partitions_by_key(spark, target, rows_of):
    table = KeyedTable(spark, target, SCHEMA, ["key"], hash_by="key")
    table.upsert(rows_of(*((str(n), 0) for n in range(200))))
    table.upsert(rows_of(("1", 1)), replacing=rows_of(("2", 0)))
    partition_rows = dict(
        values(table.read(partitions=table.partitions_of(rows_of(("1", 0), ("2", 0)))))
    )
    assert (
        partition_rows["1"] == 1
        and "2" not in partition_rows
        and len(partition_rows) < 50
    )
    assert values(table.read(partitions=table.partitions_of(rows_of()))) == []
    assert KeyedTable(spark, target, SCHEMA, ["key"]).read().count() == 199


def test_upsert_newer_ignores_stale_rows(keyed, rows_of):
    keyed.upsert_newer(rows_of(("a", 5), ("b", 5)), "n")
    keyed.upsert_newer(rows_of(("a", 4), ("b", 6), ("c", 1)), "n")
    assert values(keyed.read()) == [("a", 5), ("b", 6), ("c", 1)]


def test_counter_add_is_idempotent_per_version(spark, target, rows_of):
    counters = CounterTable(spark, target, SCHEMA, ["key"])
    counters.add(rows_of(("a", 2), ("b", 1)), version=0)
    for _ in range(2):
        counters.add(rows_of(("a", 1), ("b", -1), ("c", 0)), version=1)
    assert values(counters.read()) == [("a", 3)]


def test_create_on_existing_table_preserves_rows_and_validates_schema(
    spark, target, rows_of
):
    AppendTable(spark, target, SCHEMA).create().append(rows_of(("a", 1)))
    assert values(AppendTable(spark, target, SCHEMA).create().read()) == [("a", 1)]
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, target, record(key=TEXT)).create()


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows_of):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(rows_of(("a", 1)))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(outer_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
