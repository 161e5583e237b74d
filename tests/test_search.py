"""Tests for querying and incrementally updating a persisted search index."""

import math
import re

import pytest

from filmloom.plans import search
from filmloom.plans.corpus import corpus_stop_filter
from filmloom.schemas import TABLE_SCHEMAS
from filmloom.sinks.search_store import SearchStore
from filmloom.sinks.tables import CounterTable
from filmloom.sources.tables import read_analyzer, read_change_set
from tests.small_catalogue import search_request
from tests.support import (
    assert_same_rows,
    frame,
    run_reference_sql,
    table,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def indexed(spark, small, small_dir, tmp_path_factory):
    index_dir = str(tmp_path_factory.mktemp("indexed"))
    SearchStore(spark, index_dir, read_analyzer(spark, small_dir)).build(small)
    return index_dir


@pytest.fixture(scope="module")
def pages(spark, small_dir, indexed):
    hits_df = search.top_hits(spark, small_dir, indexed)
    return values(hits_df, "request_id", "hit_rank", "id", "score")


@pytest.mark.parametrize(
    ("request_id", "expected"),
    [
        pytest.param(1, ["f1", "f2"], id="a nested match takes any of the terms"),
        pytest.param(2, ["f1"], id="nested clauses meet in one entry"),
        pytest.param(3, ["f1", "f2"], id="flat clauses may match different names"),
        pytest.param(5, ["f2"], id="Russian words match through their stem"),
        pytest.param(6, [None], id="stop words match nothing"),
        pytest.param(7, ["f3"], id="slashes are no operators"),
        pytest.param(8, ["f4"], id="free text may be an id"),
        pytest.param(9, ["f1", "f2"], id="genre names are searched"),
        pytest.param(12, ["p2"], id="roles are searched per film"),
    ],
)
def test_returns_hits_in_rank_order(pages, request_id, expected):
    assert [
        doc_id for query_id, _, doc_id, _ in pages if query_id == request_id
    ] == expected


def test_fuzzy_search_counts_transposition_as_one_edit(pages):
    assert {doc_id for query_id, _, doc_id, _ in pages if query_id == 4} == {
        "f1",
        "f2",
        "f3",
        "f4",
    }


def test_bm25_score_matches_manual_calculation(pages):
    # The four titles have 2, 2, 1 and 1 terms. The query term occurs once, in a two-term title.
    expected = math.log(1 + 3.5 / 1.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 1.5))
    assert [score for query_id, _, _, score in pages if query_id == 10] == [
        pytest.approx(expected)
    ]


def test_acceptance_checks(spark, small_dir, indexed):
    assert dict(values(search.acceptance_checks(spark, small_dir, indexed))) == {
        "all_movies": 4,
        "na_hits": 1,
        "na_literals": 1,
        "fuzzy_camp": 4,
        "nested_actor": 2,
        "one_writer": 1,
        "no_director": 3,
        "genre_buckets": 2,
    }


def test_acceptance_checks_on_edge_case_rows(spark, odd_dir, tmp_path, target):
    requests = [
        search_request(0, "query_string", "N//A"),
        search_request(1, "fuzzy", "camp"),
        search_request(2, "nested", must=[("actors.name", "Camp")]),
    ]
    tables = {name: table(odd_dir, name) for name in TABLE_SCHEMAS} | {
        "search_requests": requests
    }
    hits = run_reference_sql(write_tables(tmp_path, **tables), "all_hits")
    na_ids, fuzzy_ids, nested_ids = (
        {hit["id"] for hit in hits if hit["request_id"] == n} for n in range(3)
    )
    texts = [
        row
        for row in run_reference_sql(odd_dir, "text_values")
        if row["index_name"] == "movies"
    ]
    movies = run_reference_sql(odd_dir, "movie_documents")
    assert dict(values(search.acceptance_checks(spark, odd_dir, target))) == {
        "all_movies": len(movies),
        "na_hits": len(na_ids),
        "na_literals": len(
            na_ids & {row["id"] for row in texts if "N/A" in (row["value"] or "")}
        ),
        "fuzzy_camp": len(fuzzy_ids),
        "nested_actor": len(nested_ids),
        "one_writer": sum(len(movie["writers_names"]) == 1 for movie in movies),
        "no_director": sum(not movie["director"] for movie in movies),
        "genre_buckets": len(run_reference_sql(odd_dir, "facet_terms")),
    }
    with pytest.raises(ValueError, match="lacks genre, person"):
        search.top_hits(spark, odd_dir, target)


def test_written_token_table_excludes_stop_words(spark, small_dir, target):
    corpus_stop_filter(spark, small_dir, target)
    title_tokens_df = spark.read.parquet(f"{target}/kept=true").filter(
        "field = 'title'"
    )
    assert values(title_tokens_df, "token") == [
        "camp",
        "empty",
        "lamp",
        "star",
        "война",
        "мир",
    ]


def _assert_index_matches(store, data_dir, suffix):
    index = store.index()
    assert_same_rows(
        index.postings.drop("leads"), run_reference_sql(data_dir, f"postings{suffix}")
    )
    assert_same_rows(
        index.term_stats().drop("avgdl"),
        run_reference_sql(data_dir, f"corpus_term_stats{suffix}"),
    )
    assert_same_rows(
        index.field_stats(), run_reference_sql(data_dir, f"corpus_field_stats{suffix}")
    )


def test_index_update_is_atomic_and_matches_full_rebuild(
    spark, small, small_dir, target, monkeypatch
):
    store = SearchStore(spark, target, read_analyzer(spark, small_dir)).built(small)
    changes = read_change_set(spark, small_dir)

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CounterTable, "add", raise_storage_error)
        store.update(small, changes)
    _assert_index_matches(store, small_dir, "")

    assert values(store.update(small, changes))
    assert values(store.update(small, changes)) == []
    _assert_index_matches(store, small_dir, "_after_changes")


@pytest.mark.parametrize("count", [1, 5_000])
def test_postings_partitions_are_pruned_for_any_term_count(
    spark, small_dir, indexed, capsys, count
):
    terms = ["star", *(f"absent{i}" for i in range(1, count))]
    schema = "index_name string, field string, term string"
    query_terms_df = frame(spark, schema, [("movies", "title", term) for term in terms])
    postings_df = (
        SearchStore(spark, indexed, read_analyzer(spark, small_dir))
        .index(query_terms_df)
        .postings
    )
    postings_df.explain("formatted")
    assert re.search(
        "PartitionFilters: .*index_name.*field.*_part", capsys.readouterr().out
    )
    actual = values(postings_df, "field", "term")
    assert ("title", "star") in actual and {field for field, _ in actual} == {"title"}
    assert len(actual) < 6 or count > 1
