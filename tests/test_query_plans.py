"""Tests for physical plan properties that affect performance at scale."""

import re
from types import SimpleNamespace

import pytest

from filmloom.operators.ordering import latest_per_key, top_per_group
from filmloom.plans import audits, browse, corpus, documents, search, sync
from filmloom.scratch import scratch_folder
from filmloom.session import (
    JOB_DEFAULTS,
    WIDE_SHUFFLE_SETTINGS,
    apply_defaults,
    default_settings,
    get_shuffle_partitions,
)
from filmloom.sources.tables import read_table
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's plan with auto-broadcast joins disabled."""

    def explain_plan(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def test_movie_documents_avoid_broadcasts_and_extra_shuffles(spark, small_dir, plan_of):
    plan = plan_of(documents.movie_documents(spark, small_dir))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    # One shuffle for each of the five tables, plus one shared by all list aggregations.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 6


def test_cursor_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(sync.scan_changed_rows(spark, small_dir))
    assert len(re.findall(r"PushedFilters: .*GreaterThan\(modified", plan)) == 5
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<id:string,modified:timestamp>"
    }


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_placeholders,
        audits.audit_completeness,
        browse.facet_people,
        browse.person_filmography,
        corpus.corpus_stems,
        search.search_count_all,
    ],
)
def test_reports_avoid_list_aggregations(spark, small_dir, plan_of, job):
    assert not re.search("collect_|Broadcast|Cartesian", plan_of(job(spark, small_dir)))


def test_latest_per_key_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    changes_df = read_table(spark, small_dir, "entity_changes")
    assert "row_number(), 1, Partial" in plan_of(
        latest_per_key(changes_df, ["id"], "change_id")
    )


def test_top_per_group_applies_large_limit_map_side(spark, plan_of):
    df = spark.range(100_000).selectExpr("id", "id % 2 AS kind")
    assert "5000, Partial" in plan_of(top_per_group(df, ["kind"], ["id"], 5000, "rank"))


def test_shuffle_partition_count_matches_physical_plan(spark, plan_of):
    for overrides, count in (({}, 8), (WIDE_SHUFFLE_SETTINGS, 16384)):
        with settings(spark, overrides):
            assert get_shuffle_partitions(spark) == count
            assert f", {count}), REPARTITION_BY_COL" in plan_of(
                spark.range(9).repartition("id")
            )


def test_explicit_settings_override_defaults(spark):
    key = "spark.sql.files.openCostInBytes"
    with settings(spark, {key: "9m"}):
        apply_defaults(spark)
        assert spark.conf.get(key) == "9m"
        spark.conf.unset(key)
        apply_defaults(spark)
        assert spark.conf.get(key) == JOB_DEFAULTS[key]


def test_scratch_tables_use_checkpoint_dir(spark):
    assert scratch_folder(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_uses_wide_shuffle_settings_unless_partitions_are_configured(master):
    def get_defaults(conf):
        return default_settings(
            SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)
        )

    assert WIDE_SHUFFLE_SETTINGS.items() <= get_defaults({}).items()
    assert (
        not WIDE_SHUFFLE_SETTINGS.keys()
        & get_defaults({"spark.sql.shuffle.partitions": "50"}).keys()
    )
