"""Tests that skew handling does not change results. Low thresholds force the hot-key code paths."""

import pytest

from filmloom.operators.differences import diff_documents
from filmloom.operators.documents import (
    build_people,
    build_people_in_segments,
    assemble_documents,
)
from filmloom.operators.entries import nested_entries
from filmloom.operators.history import build_film_versions
from filmloom.operators.indexing import build_catalogue_postings, postings
from filmloom.operators.ordering import number_rows
from filmloom.operators.skew import repeat_rows
from filmloom.operators.units import extract_document_units
from filmloom.plans import all_jobs
from filmloom.scratch import materialize
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table
from tests.support import assert_same_rows, frame, settings, run_reference_sql, values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def catalogue(spark, odd_dir):
    return read_catalogue(spark, odd_dir)


@pytest.fixture(scope="module")
def segments(catalogue):
    return materialize(build_people_in_segments(catalogue, segment_links=5))


def test_films_of_hot_person_key_are_split_across_segments(segments):
    max_segment_size = segments.selectExpr("max(size(films))").first()[0]
    film_counts_df = (
        segments.selectExpr("id", "size(films) AS n").groupBy("id").sum("n")
    )
    assert 2 * max_segment_size < max(values(film_counts_df, "sum(n)"))


def test_assembled_segments_match_full_documents(catalogue, segments, odd_dir):
    expected = run_reference_sql(odd_dir, "person_documents")
    assert_same_rows(assemble_documents(segments, "person"), expected)
    assert_same_rows(build_people(catalogue, segment_links=5), expected)


def test_segment_postings_match_full_document_postings(spark, segments, odd_dir):
    postings_df = postings(
        extract_document_units({"person": segments}), read_analyzer(spark, odd_dir)
    )
    expected = [
        row
        for row in run_reference_sql(odd_dir, "postings")
        if row["index_name"] == "person"
    ]
    assert_same_rows(postings_df.drop("leads"), expected)


def test_segment_diff_reports_document_level_changes(small):
    updated = small.replacing(
        person_film_work=small.person_film_work.filter("film_work_id != 'f5'")
    )
    old_df, new_df = (
        build_people_in_segments(state, segment_links=2) for state in (small, updated)
    )
    assert values(diff_documents(old_df, new_df, "person")) == [
        ("p3", "update", ["films"])
    ]


def test_films_with_many_credits_are_indexed_per_credit(spark, catalogue, odd_dir):
    postings_df = materialize(
        build_catalogue_postings(catalogue, read_analyzer(spark, odd_dir), limit=8)
    )
    assert_same_rows(postings_df.drop("leads"), run_reference_sql(odd_dir, "postings"))
    unit_count = sum(
        row["units"] for row in run_reference_sql(odd_dir, "corpus_field_stats")
    )
    assert postings_df.filter("leads").count() == unit_count


def test_large_array_entries_are_numbered_across_partitions(spark, catalogue, odd_dir):
    with settings(spark, NO_COALESCING):
        assert_same_rows(
            nested_entries(catalogue, limit=8),
            run_reference_sql(odd_dir, "nested_elements"),
        )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr("least(id % 10, 2) AS team", "-id AS score")
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows(df, ["team"], ["score"], "place")
    row_number_expr = (
        "bigint(row_number() OVER (PARTITION BY team ORDER BY score)) AS place"
    )
    assert len(numbered_df.inputFiles()) > 8
    assert values(numbered_df) == values(df.selectExpr("*", row_number_expr))


@pytest.mark.parametrize("blocks", ["2", "7", "60"])
def test_history_is_independent_of_partition_count(spark, catalogue, odd_dir, blocks):
    changelog_df = read_table(spark, odd_dir, "entity_changes")
    with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": blocks}):
        versions_df = build_film_versions(catalogue.film_work, changelog_df)
    assert_same_rows(versions_df, run_reference_sql(odd_dir, "film_history"))


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    counts_df = frame(spark, "key string, n bigint", [("a", 1), ("b", 4), ("c", 9)])
    assert (
        "".join(values(repeat_rows(counts_df, "n", chunk=4), "key"))
        == "a" + "b" * 4 + "c" * 9
    )


@pytest.mark.parametrize(
    "name",
    ["change_fanout", "movie_documents", "search_count_all", "search_with_facets"],
)
def test_results_match_reference_when_skewed_joins_are_split(
    large_table_spark, odd_dir, name
):
    assert_same_rows(
        all_jobs()[name](large_table_spark, odd_dir), run_reference_sql(odd_dir, name)
    )
