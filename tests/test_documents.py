"""Tests for building, transforming and exporting documents."""

import json
import math
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from filmloom.functions.strict import SchemaValidationError
from filmloom.operators.documents import build_movies, build_people
from filmloom.operators.transforms import make_batch_transform, remove_placeholders
from filmloom.plans.audits import audit_links, cast_uuid_keys
from filmloom.plans.documents import custom_transform, sink_bulk_export
from filmloom.plans.sync import batch_changes, page_changes
from filmloom.sources.tables import read_catalogue, read_table
from tests.odd_rows import KEY
from tests.support import (
    assert_same_rows,
    by_id,
    run_reference_sql,
    values,
    write_tables,
)


def test_movie_array_columns(small):
    movies_df = build_movies(small).selectExpr(
        "id",
        "genre.id AS genres",
        "director",
        "actors.id AS cast",
        "actors_names",
        "writers_names",
    )
    assert values(movies_df) == [
        ("f1", ["g1", "g2"], ["Omar Camp"], ["p1"], ["Omar Camp"], ["Ann Camp"]),
        (
            "f2",
            ["g1"],
            [],
            ["p2", "p3", "p4"],
            ["Omar Lee", "Ann Camp", "Omar Lee"],
            [],
        ),
        ("f3", [], [], [], [], []),
        ("f4", [], [], [], [], []),
    ]


def test_person_documents_keep_duplicate_roles_null_roles_and_unknown_films(small):
    films_by_person = {
        key: row["films"] for key, row in by_id(build_people(small)).items()
    }
    assert {
        key: [tuple(film.values()) for film in films]
        for key, films in films_by_person.items()
    } == {
        "p1": [("f1", ["actor", "actor", "director"])],
        "p2": [("f2", ["actor"]), ("f3", ["producer"])],
        "p3": [("f1", ["writer"]), ("f2", ["actor"]), ("f5", ["actor"])],
        "p4": [("f2", ["actor"]), ("f3", [None]), ("f9", ["writer"])],
        "p5": [],
    }


def test_documents_are_unchanged_without_transform(spark, small_dir, small):
    assert_same_rows(
        custom_transform(spark, small_dir, transform=None), build_movies(small)
    )


def test_remove_placeholders_is_idempotent(spark, odd_dir):
    df = remove_placeholders(
        remove_placeholders(build_movies(read_catalogue(spark, odd_dir)))
    )
    assert_same_rows(df, run_reference_sql(odd_dir, "movies_without_placeholders"))


def test_applies_python_batch_transform(spark, small_dir):
    uppercase_titles = make_batch_transform(
        lambda batch: [d | {"title": d["title"].upper()} for d in batch], "movies"
    )
    assert (
        by_id(custom_transform(spark, small_dir, transform=uppercase_titles))["f1"][
            "title"
        ]
        == "STAR CAMP"
    )


@pytest.mark.parametrize(
    ("column", "value", "fault"),
    [
        ("modified", "now()", "undeclared_field movies.modified"),
        (
            "actors",
            "array(struct('p1' AS id, 40 AS age))",
            "undeclared_field movies.actors.age",
        ),
        ("title", "7", "wrong_type movies.title"),
    ],
)
def test_rejects_transform_that_violates_schema(spark, small_dir, column, value, fault):
    with pytest.raises(SchemaValidationError, match=fault):
        custom_transform(
            spark, small_dir, transform=lambda df: df.withColumn(column, expr(value))
        )


@pytest.mark.parametrize(
    "transform",
    [
        lambda df: df.union(df),
        lambda df: df.withColumn("id", expr("nullif(id, 'f1')")),
        lambda df: df.withColumn("id", expr("replace(id, 'f1')")),
    ],
    ids=["repeated", "null", "empty"],
)
def test_rejects_transform_that_produces_invalid_ids(spark, small_dir, transform):
    with pytest.raises(SchemaValidationError, match="bad_id"):
        custom_transform(spark, small_dir, transform=transform)


def test_rejects_python_transform_that_adds_fields(small):
    add_tag = make_batch_transform(
        lambda batch: [document | {"tag": 1} for document in batch], "movies"
    )
    with pytest.raises(PythonException, match="undeclared_field"):
        add_tag(build_movies(small)).collect()


def test_bulk_actions_round_trip(spark, odd_dir):
    lines = by_id(sink_bulk_export(spark, odd_dir))
    documents = run_reference_sql(odd_dir, "movie_documents")
    assert len(lines) == len(documents)
    for document in documents:
        if not math.isfinite(document["imdb_rating"] or 0):
            document["imdb_rating"] = None
        (line,) = lines[document["id"]]["line"].splitlines()
        assert json.loads(line) == {
            "_index": "movies",
            "_id": document["id"],
            "_source": document,
        }


def test_batch_files_contain_all_changed_movies_in_order(spark, odd_dir, target):
    sizes = values(
        batch_changes(spark, odd_dir, target, batch_size=7), "batch_no", "documents"
    )
    exported_ids = []
    for batch_no, document_count in sizes:
        (path,) = Path(target).glob(f"batches/batch_no={batch_no}/part-*")
        exported_ids += [
            json.loads(line)["id"] for line in path.read_text("utf-8").splitlines()
        ]
        assert len(exported_ids) == 7 * (batch_no - 1) + document_count
    changed_films = sorted(
        (film["modified"], film["id"])
        for film in run_reference_sql(odd_dir, "union_changed_films")
    )
    assert exported_ids == [key for _, key in changed_films]


def test_pagination_keeps_tied_rows_across_page_boundaries(spark, small, tmp_path):
    input_dir = write_tables(tmp_path, person=by_id(small.person).values())
    pages = values(
        page_changes(spark, input_dir, page_size=2), "page_no", "page_row", "id"
    )
    assert pages == [
        (1, 1, "p1"),
        (1, 2, "p2"),
        (2, 1, "p4"),
        (2, 2, "p3"),
        (3, 1, "p5"),
    ]


def test_quarantines_links_excluded_from_movie_documents(spark, small_dir, target):
    audit_links(spark, small_dir, target)
    assert values(
        spark.read.parquet(target), "film_work_id", "person_id", "status"
    ) == [
        ("f1", "p1", "repeated"),
        ("f3", None, "unknown_target"),
        ("f3", "p2", "other_role"),
        ("f3", "p4", "other_role"),
        ("f3", "p9", "unknown_target"),
        ("f5", "p3", "undated_film"),
        ("f9", "p4", "unknown_film"),
    ]


def test_links_are_written_with_canonical_keys(spark, tmp_path, target):
    links = [
        (KEY.upper(), None, "a"),
        (f"{{{KEY}}}", KEY.replace("-", ""), "b"),
        (KEY, " ", "c"),
    ]
    cast_uuid_keys(spark, write_tables(tmp_path, person_film_work=links), target)
    output_df = read_table(spark, target, "person_film_work")
    assert values(output_df) == [(KEY, None, "a"), (KEY, KEY, "b")]
    assert values(spark.read.parquet(f"{target}/malformed_links.parquet"), "role") == [
        "c"
    ]
