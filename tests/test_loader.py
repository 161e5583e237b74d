"""Tests for strict validation and loading of queued JSON documents."""

import pytest

from filmloom.functions.strict import SchemaValidationError
from filmloom.loader import Loader, validate_messages
from filmloom.plans.loading import sink_rejects
from filmloom.sources.tables import read_table
from tests.support import by_id, frame, values

QUEUE_SCHEMA = "seq_no bigint, index_name string, doc string"

# Synthetic messages, most of them intentionally invalid.
VALIDATION_CASES = [
    ("films", '{"id": "a"}', "unknown_index"),
    ("genre", None, "malformed"),
    ("genre", "", "malformed"),
    ("genre", "null", "malformed"),
    ("genre", '{"id": "a"', "malformed"),
    ("genre", '{"id": "a"} {"id": "b"}', "malformed"),
    ("genre", '{"id": "a",}', "malformed"),
    ("genre", "{'id': 'a'}", "malformed"),
    ("genre", '{"id": "a\nb"}', "malformed"),
    ("movies", '{"id": "a", "imdb_rating": NaN}', "malformed"),
    ("movies", '{"id": "a", "imdb_rating": 07}', "malformed"),
    ("genre", '{"name": 1, "extra": 1}', "bad_id"),
    ("genre", '{"id": "a", "id": null}', "bad_id"),
    ("genre", '{"id": "i\\ud800"}', "bad_id"),
    (
        "genre",
        '{"id": "a", "name": ' + "[" * 20_000 + '"]"' + "]" * 20_000 + "}",
        "wrong_type",
    ),
    (
        "genre",
        '{"id": "a", "name": ' + "[" * 20_000 + "1," + "]" * 20_000 + "}",
        "malformed",
    ),
    ("genre", '{"id": "a", "name": ' + "[" * 20_000 + "}", "malformed"),
    ("genre", '{"id": "a", "name": 1, "extra": null}', "undeclared_field"),
    ("movies", '{"id": "a", "actors": [7, {"age": 7}]}', "undeclared_field"),
    ("movies", '{"id": "a", "actors": {"age": 7}}', "wrong_type"),
    ("movies", '{"id": "a", "director": [{"age": 7}]}', "wrong_type"),
    ("movies", '{"id": "a", "imdb_rating": "7"}', "wrong_type"),
    ("person", '{"id": "a", "films": [{"role": [false]}]}', "wrong_type"),
    ("genre", '{"id": "a", "name": 1, "name": "last"}', "ok"),
    ("movies", ' {"\\u0069d" : "a", "imdb_rating": 1e1, "genre": [null]}\n', "ok"),
]


def test_validation_reports_most_severe_error_per_message(spark):
    queue_df = frame(
        spark,
        QUEUE_SCHEMA,
        [(n, name, doc) for n, (name, doc, _) in enumerate(VALIDATION_CASES)],
    )
    actual = values(
        validate_messages(queue_df), "seq_no", "index_name", "doc", "verdict"
    )
    assert [row[1:] for row in actual] == VALIDATION_CASES


def test_decodes_escapes_and_keeps_last_value_of_duplicate_keys(spark, target):
    docs = [
        '{"id": "x", "\\u0069d": "a", "title": 1, "title": "\\u0451\\n\\ud83c\\udfac"}',
        '{"id": "b", "actors": 1, "actors": [{"name": [], "name": "n"}],'
        ' "title": "t", "title": null}',
        '{"id": "c", "imdb_rating": {"deep": [1]}, "imdb_rating": 7,'
        ' "director": "d", "director": []}',
    ]
    loader = Loader(spark, target)
    loader.load(
        frame(spark, QUEUE_SCHEMA, [(n, "movies", doc) for n, doc in enumerate(docs)]),
        ["movies"],
    )
    assert values(
        loader.documents(), "id", "title", "actors", "imdb_rating", "director"
    ) == [
        ("a", "ё\n\U0001f3ac", None, None, None),
        ("b", None, [{"id": None, "name": "n"}], None, None),
        ("c", None, None, 7.0, []),
    ]


def test_valid_documents_are_stored_without_field_loss_or_id_collisions(spark, target):
    docs = [
        '{"id": "e", "title": "t", "imdb_rating": 7.'
        + "1" * 1_200
        + ', "description": "d"}',
        '{"id": "i?", "title": "real"}',
        '{"id": "i\\ud800", "title": "rival"}',
        '{"id": "j", "title": "half \\ud800"}',
    ]
    loader = Loader(spark, target)
    loader.load(
        frame(spark, QUEUE_SCHEMA, [(n, "movies", doc) for n, doc in enumerate(docs)]),
        ["movies"],
    )
    assert values(loader.documents(), "id", "title", "imdb_rating", "description") == [
        ("e", "t", pytest.approx(64 / 9), "d"),
        ("i?", "real", None, None),
        ("j", "half \ufffd", None, None),
    ]
    assert values(loader.rejects.read(), "seq_no", "verdict") == [(2, "bad_id")]


def test_load_is_idempotent(spark, small_dir, target):
    loader = Loader(spark, target)
    queue_df = read_table(spark, small_dir, "load_queue")
    for batch_df in (queue_df, queue_df.filter("seq_no != 3")):
        loader.load(batch_df)
        assert values(loader.documents(), "id", "seq_no") == [
            ("f1", 4),
            ("g1", 3),
            ("p7", 6),
        ]
        assert values(loader.rejects.read(), "seq_no") == [2, 5]


def test_fail_fast_writes_nothing(spark, small_dir, target):
    loader = Loader(spark, target, fail_fast=True)
    with pytest.raises(SchemaValidationError):
        loader.load(read_table(spark, small_dir, "load_queue"))
    assert values(loader.documents()) == []


def test_rejects_report_is_idempotent(spark, small_dir, target):
    sink_rejects(spark, small_dir, target)
    report = by_id(sink_rejects(spark, small_dir, target), "seq_no")
    assert {seq_no: row["superseded"] for seq_no, row in report.items()} == {
        2: True,
        5: False,
    }
