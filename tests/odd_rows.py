"""Synthetic edge-case rows to add to a test catalogue. Some are intentionally invalid."""

import json
from datetime import UTC, datetime

from tests.small_catalogue import at, entity_change, link_change, search_request

OLD_TIMESTAMP = datetime(1965, 5, 5, 5, 5, 5, 5, tzinfo=UTC)
NEW_TIMESTAMP = datetime(2024, 2, 20, tzinfo=UTC)
KEY = "0a1b2c3d-0000-4000-8000-00000000abcd"

_SAMPLE_TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
_CHAIN = range(12)

EDGE_CASE_ROWS = {
    "film_work": [
        (
            KEY,
            'Quote " \\ \n\r \u0085',
            "tab\there \U0001f3ac x_y 1,000;5 U.S.A.",
            10.0,
            NEW_TIMESTAMP,
        ),
        ("", "", " N/A ", float("nan"), OLD_TIMESTAMP),
        ("odd-1", "N/A", "a N/A b", float("inf"), NEW_TIMESTAMP),
        ("odd-2", "￮ wide", "Café CAFÉ ёлки ЁЛКА sheriff’s it's", -0.1, OLD_TIMESTAMP),
        ("odd-3", "\U00010400 deep", "a" * 50_000, 0.0, OLD_TIMESTAMP),
        ("odd-4", None, "the of и", None, OLD_TIMESTAMP),
        ("odd-5", "Twin", _SAMPLE_TEXT, 7.0, None),
        ("odd-6", "Twin", _SAMPLE_TEXT.upper(), 7.0, NEW_TIMESTAMP),
        ("odd-7", "Twin ", f"{_SAMPLE_TEXT} fifteen", 7.0, NEW_TIMESTAMP),
        *((f"chain-{n}", "Chain", None, 5.0, OLD_TIMESTAMP) for n in _CHAIN),
    ],
    "person": [
        ("odd-a", None, NEW_TIMESTAMP),
        ("odd-b", "  Mara   Quill ", None),
        ("odd-c", "mara quill", OLD_TIMESTAMP),
        ("odd-d", "Mara Qulil", OLD_TIMESTAMP),
        ("odd-e", "\U0001f3acara Qulil", NEW_TIMESTAMP),
        ("odd-f", "N/A", OLD_TIMESTAMP),
        ("odd-g", "", OLD_TIMESTAMP),
        ("odd-1", "Shares A Film's Id", NEW_TIMESTAMP),
        *((f"link-{n}", "Chain Link", OLD_TIMESTAMP) for n in _CHAIN),
    ],
    "genre": [
        ("odd-x", "Twin Genre", NEW_TIMESTAMP),
        ("odd-y", "Twin Genre", None),
        ("odd-z", None, OLD_TIMESTAMP),
    ],
    "person_film_work": [
        *[(None, None, None), ("odd-1", None, "actor"), (None, "odd-a", "actor")] * 2,
        *[
            ("odd-1", "odd-a", "actor"),
            ("odd-1", "odd-a", None),
            ("odd-1", "odd-f", "writer"),
        ]
        * 3,
        *(
            (film_id, f"odd-{suffix}", "actor")
            for film_id in ("odd-5", "odd-6", "odd-7")
            for suffix in "bcde"
        ),
        *(
            (film_id, "odd-a", "director")
            for film_id in ("odd-5", "odd-6", "odd-7", "")
        ),
        *(
            (f"chain-{n}", f"link-{n + offset}", "writer")
            for n in _CHAIN
            for offset in (0, 1)
        ),
        ("odd-2", "odd-g", "director"),
        ("odd-2", "odd-1", "the"),
        ("odd-2", "not-yet", "actor"),
        (KEY.upper(), "odd-c", "Actor"),
        (f"{{{KEY.replace('-', '')}}}", f"{KEY}\n", "actor"),
        (f"{KEY}-", f"{{{KEY}", "actor "),
    ],
    "genre_film_work": [
        *(
            ("odd-6", genre_id)
            for genre_id in ("odd-x", "odd-x", "odd-y", "odd-z", None)
        ),
        ("odd-5", "odd-x"),
        ("odd-7", "odd-y"),
        (None, "odd-x"),
    ],
    "entity_changes": [
        entity_change(
            900_003, at(20), "film_work", "odd-2", title="star", rating=float("nan")
        ),
        entity_change(
            900_001, at(0), "film_work", "odd-2", title="star", rating=float("nan")
        ),
        entity_change(900_004, at(30, 1), "film_work", "odd-2", op="delete"),
        entity_change(
            900_005,
            at(60, -1),
            "film_work",
            "odd-2",
            title="star star",
            modified=OLD_TIMESTAMP,
        ),
        *[entity_change(900_002, at(10), "film_work", "odd-2", op="truncate")] * 2,
        entity_change(
            900_006,
            at(60),
            "film_work",
            "odd-5",
            title="Dated at last",
            modified=at(59),
        ),
        entity_change(
            900_007, at(61), "film_work", "odd-7", title="Undated now", modified=None
        ),
        entity_change(900_008, at(62), "film_work", "never-was", op="delete"),
        entity_change(
            900_009, at(63), "person", "not-yet", full_name="Late Comer", title="stray"
        ),
        entity_change(900_010, at(64), "person", "odd-d", op="delete"),
        entity_change(
            900_011, at(65), "genre", "odd-y", name="TWIN genre", modified=at(64, -1)
        ),
        entity_change(900_012, at(66), "studio", "odd-1", name="No such table"),
        entity_change(-5, at(-30), "film_work", "odd-4", title="Before the log"),
    ],
    "link_changes": [
        link_change(
            900_003, at(-5), "insert", "odd-2", person_id="odd-a", role="writer"
        ),
        link_change(
            900_004, at(-5, -1), "insert", "odd-2", person_id="odd-a", role="writer"
        ),
        link_change(
            900_002, at(25), "delete", "odd-2", person_id="odd-a", role="writer"
        ),
        *[
            link_change(
                900_001, at(25, 1), "insert", "odd-2", person_id="odd-a", role="writer"
            )
        ]
        * 2,
        link_change(900_005, at(1), "delete", "odd-1", person_id="odd-a"),
        link_change(900_006, at(2), "delete", None),
        link_change(
            900_007,
            at(3),
            "delete",
            "odd-6",
            genre_id="odd-x",
            person_id="stray",
            role="too",
        ),
        link_change(900_008, at(4), "insert", "odd-3", genre_id="odd-y"),
        link_change(900_009, at(5), "upsert", "odd-4", genre_id="odd-x"),
        link_change(900_010, at(6), "insert", "odd-4", table_name="studio_film_work"),
    ],
    "load_queue": [
        (900_000 + i, at(i), index_name, json.dumps(document))
        for i, (index_name, document) in enumerate(
            [
                (
                    "movies",
                    {
                        "id": "odd-1",
                        "imdb_rating": 7,
                        "actors": [None, {}, {"id": None}],
                    },
                ),
                ("movies", {"id": "odd-1", "actors": [{"id": "x", "age": None}]}),
                ("movies", {"id": "odd-2", "Title": "case matters"}),
                ("movies", {"id": "odd-2", "title": "\U0001f3ac\n", "director": []}),
                ("movies", {"id": "odd-3", "imdb_rating": True}),
                ("Movies", {"id": "odd-3"}),
                ("person", {"id": "odd-a", "films": [{"role": [None, "x", "x"]}]}),
                ("person", {"id": "odd-b", "films": [{"role": "actor"}]}),
                ("genre", {"id": ""}),
                ("genre", {"id": 7}),
                ("genre", [{"id": "odd-x"}]),
            ]
        )
    ],
    "search_requests": [
        search_request(901, "must", must=[("title", "twin"), None]),
        search_request(
            902,
            "must",
            must=[("title", "twin"), ("title", "twin twin"), ("description", "two")],
        ),
        search_request(903, "must", must=[("genre.name", "twin")]),
        search_request(904, "nested", must=[("title", "twin")]),
        search_request(
            905, "nested", must=[("actors.name", "mara"), ("actors.name", "QUILL")]
        ),
        search_request(906, "nested"),
        search_request(907, "match", "twin", "genre.name"),
        search_request(908, "match", "twin", "title", index="nowhere"),
        search_request(909, "multi_match", "twin", "id", index="person"),
        search_request(910, "fuzzy", "tiwn tiwn qiull елкк"),
        search_request(911, "query_string", ""),
        search_request(912, "query_string", "Twin"),
        search_request(913, "term", "", "id"),
        search_request(914, "term", "odd-1", "id", index="person"),
        search_request(915, "term", "N/A", "full_name.raw", index="person"),
        search_request(916, "term", "Twin", "title"),
        search_request(917, "prefix", "tw", "title"),
    ],
}
