"""Small synthetic test inputs with manually calculated expected results."""

from datetime import date
from math import log
from typing import NamedTuple

from filmloom.operators.polling import STATE_KEYS
from tests.small_catalogue import (
    T1,
    T2,
    T3,
    T4,
    TABLES,
    at,
    entity_change,
    link_change,
    search_request,
)


class Example(NamedTuple):
    """A job's input tables, the output columns to compare, and the expected rows."""

    tables: dict
    columns: str
    rows: list[tuple]


def film(film_id, title=None, description=None, rating=None, modified=T1):
    return film_id, title, description, rating, modified


def people(**names):
    return [(person_id, name, T1) for person_id, name in names.items()]


def message(seq_no, index_name, doc):
    return seq_no, at(seq_no), index_name, doc


UUID = "0123abcd-0000-4000-8000-00000000000f"
CREDITS = "person_film_work"
GENRES = "genre_film_work"

_CHANGED_TABLES = {
    "film_work": [
        film("both", modified=T2),
        film("direct", modified=T3),
        film("quiet"),
        film("sole"),
        film("undated", modified=None),
    ],
    "person": [("idle", "I", T3), ("new", "N", T3), ("on_cursor", "O", T2)],
    "genre": [("g", "G", T4)],
    CREDITS: [
        *(
            (film_id, "new", None)
            for film_id in ("both", "direct", "sole", "sole", "undated", "unknown")
        ),
        ("quiet", "on_cursor", "actor"),
    ],
    GENRES: [("both", "g")],
    "sync_state": [(key, T2) for key in STATE_KEYS.values()],
}

_RATING_TABLES = {
    "film_work": [
        film("a", "Star", rating=8.0),
        film("b", None, "star", 8.0),
        film("c", "Star", rating=11.0),
        film("d", "Moon", rating=2.0),
        film("u", "Star", rating=5.0, modified=None),
    ],
    "person": people(p="Ann", q="Ann", r="N/A", s=None),
    "genre": [("g", "Drama", T1), ("h", "Drama", T1), ("i", None, T1)],
    CREDITS: [
        *((film_id, "p", "director") for film_id in "abcu"),
        *((film_id, person_id, "actor") for film_id in "aac" for person_id in "pqr"),
        ("u", "q", "actor"),
        ("d", "p", None),
        ("x", "q", "writer"),
    ],
    GENRES: [
        ("a", "g"),
        ("a", "g"),
        ("a", "h"),
        ("b", "g"),
        ("c", "g"),
        ("d", "g"),
        ("a", "i"),
    ],
    "search_requests": [
        search_request(1, "multi_match", "stars"),
        search_request(2, "term", "Star", "title.raw"),
        search_request(3, "term", "star", "title.raw"),
        search_request(4, "term", "Ann", "full_name.raw", "person"),
        search_request(5, "term", "a", "id", "genre"),
    ],
}

# All three descriptions have two terms, so a term that occurs once scores exactly its IDF.
_DESCRIPTION_TABLES = {
    "film_work": [
        film("a", None, "red moon"),
        film("b", None, "red red"),
        film("c", None, "far sun"),
    ],
    "search_requests": [
        search_request(1, "match", "Moon moon red mist", "description"),
        search_request(2, "term", "a", "id"),
        search_request(3, "match", "rde zzzz", "description"),
    ],
}
_RARE = log(1 + 2.5 / 1.5)
_COMMON = log(1 + 1.5 / 2.5)
_TWICE = 2.2 * 2 / 3.2

_ENTITY_CHANGE_TABLES = {
    "film_work": [
        film("back", "Old moon"),
        film("gone", "Moon"),
        film("same", "Sun sun"),
    ],
    "entity_changes": [
        entity_change(4, at(4), "film_work", "back", title="New sun", modified=T1),
        entity_change(3, at(3), "film_work", "back", op="delete"),
        entity_change(2, at(2), "film_work", "back", title="Old moon"),
        entity_change(6, at(6), "film_work", "gone", op="delete"),
        entity_change(5, at(5), "film_work", "gone", title="Late moon"),
        entity_change(5, at(5), "film_work", "gone", title="Late moon"),
        entity_change(7, at(7), "film_work", "same", op="insert", title="Ignored"),
    ],
    "search_requests": [search_request(1, "match", "moon sun", "title")],
}

_LINK_CHANGE_TABLES = {
    "film_work": [film("a"), film("b"), film("u", modified=None)],
    "person": people(p="Ann"),
    "genre": [("g", "Drama", T1), ("h", "Drama", T1), ("i", "War", T1)],
    CREDITS: [("a", "p", None), ("a", "p", None), ("a", "p", "actor")],
    GENRES: [("a", "g"), ("a", "h"), ("b", "i")],
    "link_changes": [
        link_change(3, at(3), "insert", "a", person_id="p"),
        link_change(2, at(2), "delete", "a", person_id="p"),
        link_change(1, at(1), "insert", "a", person_id="p"),
        *[link_change(4, at(4), "insert", "a", person_id="p", role="actor")] * 2,
        link_change(5, at(5), "delete", "a", genre_id="g"),
        link_change(7, at(7), "delete", "b", genre_id="i"),
        link_change(6, at(6), "insert", "b", genre_id="i"),
        link_change(8, at(8), "insert", "b", genre_id="h"),
        link_change(9, at(9), "insert", "u", genre_id="h"),
    ],
}

_POLLING_TABLES = {
    "person": [("p", None, at(0))],
    "entity_changes": [
        entity_change(1, at(10), "person", "p", modified=at(0)),
        entity_change(2, at(50), "person", "p"),
        entity_change(3, at(60, -1), "person", "q", modified=at(20)),
        entity_change(4, at(60), "person", "r", modified=at(20)),
        entity_change(5, at(61), "person", "s", modified=None),
    ],
}

_MINUTES_PER_DAY = 24 * 60

EXAMPLES = {
    "keyword_fields": Example(
        {
            "film_work": [
                film("a"),
                film("b", "x"),
                film("c", "Y"),
                film("d", "x"),
                film("e", ""),
            ]
        },
        "id sort_position same_value",
        [("a", 5, 0), ("b", 3, 2), ("c", 2, 1), ("d", 4, 2), ("e", 1, 1)],
    ),
    "nested_elements": Example(
        _LINK_CHANGE_TABLES,
        "id list_name list_position element_id name role",
        [
            ("a", "actors", 0, "p", "Ann", None),
            ("a", "genre", 0, "g", "Drama", None),
            ("a", "genre", 1, "h", "Drama", None),
            ("b", "genre", 0, "i", "War", None),
            ("p", "films", 0, "a", None, [None, None, "actor"]),
        ],
    ),
    "search_count_all": Example(
        TABLES,
        "index_name documents nested_entries",
        [("genre", 3, 0), ("movies", 4, 8), ("person", 5, 9)],
    ),
    "search_term": Example(
        _RATING_TABLES,
        "request_id id film_count role_count",
        [(2, "a", None, None), (2, "c", None, None), (4, "p", 5, 8), (4, "q", 4, 5)],
    ),
    "search_relevance": Example(
        _DESCRIPTION_TABLES,
        "id term query_tf tf df contribution",
        [
            ("a", "moon", 2, 1, 1, 2 * _RARE),
            ("a", "red", 1, 1, 2, _COMMON),
            ("b", "red", 1, 2, 2, _COMMON * _TWICE),
        ],
    ),
    "search_with_facets": Example(
        _RATING_TABLES, "genre_name doc_count avg_rating", [("Drama", 3, 8.0)]
    ),
    "more_like_this": Example(
        _DESCRIPTION_TABLES,
        "request_id id score total_hits",
        [(2, "b", _COMMON * _TWICE, 1)],
    ),
    "search_suggestions": Example(
        _DESCRIPTION_TABLES,
        "request_id query_term suggestion edits df",
        [(3, "rde", "red", 1, 2)],
    ),
    "search_completions": Example(
        {
            "film_work": [
                *(film(str(n), "Ab", rating=float(n)) for n in range(4)),
                film("4", " ab ", rating=11.0),
                film("5", "A  c", rating=3.0),
                film("6", " "),
            ]
        },
        "typed completion_rank id matches",
        [
            *(("a", rank, film_id, 6) for rank, film_id in enumerate("35210", 1)),
            ("a ", 1, "5", 1),
            *(("ab", rank, film_id, 5) for rank, film_id in enumerate("32104", 1)),
        ],
    ),
    "genre_significant_terms": Example(
        {
            "film_work": [
                *(film(film_id, None, "gun film") for film_id in "ab"),
                film("c", None, "gun gun film horse"),
                film("d", None, "film horse"),
                *(film(film_id, None, "film") for film_id in "ef"),
                film("g"),
            ],
            "genre": [("west", None, None)],
            GENRES: [(film_id, "west") for film_id in "aabcdg"],
        },
        "term_rank term genre_df df score",
        [(1, "gun", 3, 3, 0.375)],
    ),
    "facet_people": Example(
        _RATING_TABLES,
        "field bucket_rank name doc_count",
        [
            ("actors_names", 1, "Ann", 2),
            ("actors_names", 2, "N/A", 2),
            ("director", 1, "Ann", 3),
        ],
    ),
    "genre_top_rated": Example(
        _RATING_TABLES,
        "genre_id movie_rank id director",
        [
            ("g", 1, "a", ["Ann"]),
            ("g", 2, "b", ["Ann"]),
            ("g", 3, "d", []),
            ("h", 1, "a", ["Ann"]),
            ("i", 1, "a", ["Ann"]),
        ],
    ),
    "person_filmography": Example(
        _RATING_TABLES,
        "id movies as_actor as_writer as_director avg_rating best_id",
        [
            ("p", 4, 2, 0, 3, 6.0, "a"),
            ("q", 2, 2, 0, 0, 8.0, "a"),
            ("r", 2, 2, 0, 0, 8.0, "a"),
            ("s", 0, 0, 0, 0, None, None),
        ],
    ),
    "frequent_collaborators": Example(
        _RATING_TABLES, "director_id actor_id films avg_rating", [("p", "q", 3, 6.5)]
    ),
    "audit_placeholders": Example(
        {
            "film_work": [film("a", "N/A ", "n/a"), film("b", "N/A")],
            "person": people(p="N/A", q="N/A"),
            CREDITS: [("a", "p", "actor"), ("a", "p", "actor"), ("a", "q", "actor")],
        },
        "field checked containing exactly documents",
        [
            ("title", 2, 2, 1, 2),
            ("description", 1, 0, 0, 0),
            ("actors_names", 2, 2, 2, 1),
            ("actors.name", 2, 2, 2, 1),
            ("full_name", 2, 2, 2, 2),
            ("films.role", 3, 0, 0, 0),
            *(
                (field, 0, 0, 0, 0)
                for field in ("director", "writers_names", "writers.name")
            ),
            *((field, 0, 0, 0, 0) for field in ("genre.name", "name")),
        ],
    ),
    "audit_collection_agreement": Example(
        _RATING_TABLES | {"person": [*people(p="Ann", q="Ann"), ("r", None, None)]},
        "film_id person_id role found_in cause",
        [
            ("a", "r", "actor", "movies", "undated_person"),
            ("c", "r", "actor", "movies", "undated_person"),
            ("u", "q", "actor", "person", "undated_film"),
            ("x", "q", "writer", "person", "unknown_film"),
        ],
    ),
    "audit_completeness": Example(
        {
            "film_work": [
                film("whole", "n/a", "\t", 0.0),
                film("bare", " N/A ", " ", 10.5),
            ],
            "person": people(p=None),
            "genre": [("g", None, None)],
            CREDITS: [
                *(("whole", "p", role) for role in ("actor", "writer", "director")),
                ("bare", "p", "writer"),
                ("bare", "unknown", "actor"),
            ],
            GENRES: [("whole", "g")],
        },
        "id no_director no_actors no_writers no_genre no_title no_description no_rating",
        [("bare", True, True, False, True, True, True, True)],
    ),
    "audit_document_sizes": Example(
        {
            "person": people(idle="I", nine="N", one="O", ten="T"),
            CREDITS: [
                (f"f{i}", person_id, role)
                for person_id, film_count in (("nine", 9), ("one", 1), ("ten", 10))
                for i in range(film_count)
                for role in ("actor", None)
            ],
        },
        "at_least documents most_entries largest_id",
        [(0, 1, 0, "idle"), (1, 2, 9, "nine"), (10, 1, 10, "ten")],
    ),
    "change_fanout": Example(
        _CHANGED_TABLES,
        "id films sole_cause",
        [("g", 1, 0), ("idle", 0, 0), ("new", 2, 1)],
    ),
    "union_changed_films": Example(
        _CHANGED_TABLES,
        "id direct via_person via_genre",
        [
            ("both", False, True, True),
            ("direct", True, False, False),
            ("sole", False, True, False),
        ],
    ),
    "extract_sync_input": Example(
        _CHANGED_TABLES,
        "table_name id film_work_id copies",
        [
            *(
                ("film_work", film_id, None, 1)
                for film_id in ("both", "direct", "sole")
            ),
            *(("person", person_id, None, 1) for person_id in ("idle", "new")),
            ("genre", "g", None, 1),
            *(
                (CREDITS, None, film_id, 1)
                for film_id in ("both", "direct", "undated", "unknown")
            ),
            (CREDITS, None, "sole", 2),
            (GENRES, None, "both", 1),
        ],
    ),
    "load_in_parts": Example(
        TABLES,
        "index_name part_no documents nested_entries saved_cursor run_no",
        [
            ("movies", 1, 1, 4, T1, 1),
            ("movies", 2, 2, 4, T2, 1),
            ("movies", 4, 1, 0, T4, 2),
            ("person", 1, 3, 6, T1, 2),
            ("person", 3, 2, 3, T3, 2),
            ("genre", 1, 2, 0, T1, 2),
            ("genre", 3, 1, 0, T3, 2),
        ],
    ),
    "merge_entity_changes": Example(
        _ENTITY_CHANGE_TABLES,
        "id title change_id",
        [("back", "New sun", 4), ("same", "Sun sun", None)],
    ),
    "merge_link_changes": Example(
        _LINK_CHANGE_TABLES,
        "film_work_id person_id genre_id role copies",
        [
            ("a", "p", None, None, 1),
            ("a", "p", None, "actor", 2),
            *((film_id, None, "h", None, 1) for film_id in "abu"),
        ],
    ),
    "film_history": Example(
        _ENTITY_CHANGE_TABLES,
        "id version_no title valid_from valid_to",
        [
            ("back", 1, "Old moon", None, at(3)),
            ("back", 2, "New sun", at(4), None),
            ("gone", 1, "Moon", None, at(5)),
            ("gone", 2, "Late moon", at(5), at(6)),
            ("same", 1, "Sun sun", None, None),
        ],
    ),
    "movie_daily_snapshots": Example(
        {
            "film_work": [film("a", "A"), film("b", "B")],
            "person": people(p="Ann"),
            CREDITS: [("a", "p", "director")],
            "entity_changes": [
                entity_change(1, at(1), "film_work", "b", title="Typo"),
                entity_change(2, at(_MINUTES_PER_DAY, -1), "film_work", "b", title="B"),
                entity_change(3, at(_MINUTES_PER_DAY), "person", "p", full_name="Anne"),
                entity_change(
                    4, at(2 * _MINUTES_PER_DAY), "film_work", "a", op="delete"
                ),
                entity_change(5, at(4 * _MINUTES_PER_DAY), "film_work", "a", title="A"),
            ],
            "link_changes": [
                link_change(
                    1,
                    at(3 * _MINUTES_PER_DAY),
                    "delete",
                    "a",
                    person_id="p",
                    role="director",
                )
            ],
        },
        "id version_no valid_from valid_to director",
        [
            ("a", 1, None, date(2024, 3, 2), ["Ann"]),
            ("a", 2, date(2024, 3, 2), date(2024, 3, 3), ["Anne"]),
            ("a", 3, date(2024, 3, 5), None, []),
            ("b", 1, None, None, []),
        ],
    ),
    "sync_missed_changes": Example(
        _POLLING_TABLES,
        "change_id cursor_at healed",
        [(1, at(0), True), (4, at(50), False), (5, at(50), False)],
    ),
    "sync_rewind_gains": Example(
        _POLLING_TABLES,
        "rewind_minutes edits seen undated",
        [
            (0, 5, 2, 1),
            (1, 5, 3, 1),
            *((minutes, 5, 4, 1) for minutes in (60, 1_440, 10_080, 43_200)),
        ],
    ),
    "sink_upsert": Example(
        {
            "film_work": [
                film("kept", "K"),
                film("old", "O"),
                film("undated", modified=None),
            ],
            "load_queue": [
                message(1, "movies", '{"id": "old"}'),
                message(2, "movies", '{"id": "undated", "title": "U"}'),
                message(3, "movies", '{"id": "kept", "title": 1}'),
            ],
        },
        "id title outcome",
        [
            ("kept", "K", "kept"),
            ("old", None, "replaced"),
            ("undated", "U", "inserted"),
        ],
    ),
    "import_queued_documents": Example(
        {
            "load_queue": [
                message(
                    1, "person", '{"id": "p", "films": [{"id": "x"}, null, {"id": ""}]}'
                ),
                message(
                    2, "movies", '{"id": "a", "actors": [{"id": "q", "name": "Early"}]}'
                ),
                message(
                    3,
                    "movies",
                    '{"id": "b", "director": ["D"], "actors": [{"id": "q"}, {"name": "No id"}],'
                    ' "writers": [{"id": "q", "name": "Z"}, {"id": "q", "name": "Y"},'
                    ' {"id": "p", "name": "Overruled"}]}',
                ),
                message(4, "movies", '{"id": "b", "title": 1}'),
            ]
            * 2
        },
        "table_name id full_name modified film_work_id person_id role",
        [
            ("film_work", "a", None, at(2), None, None, None),
            ("film_work", "b", None, at(3), None, None, None),
            ("person", "p", None, at(1), None, None, None),
            ("person", "q", "Y", at(3), None, None, None),
            (CREDITS, None, None, None, "x", "p", None),
            (CREDITS, None, None, None, "a", "q", "actor"),
            (CREDITS, None, None, None, "b", "q", "actor"),
            (CREDITS, None, None, None, "b", "q", "writer"),
            (CREDITS, None, None, None, "b", "p", "writer"),
        ],
    ),
    "duplicate_people": Example(
        {
            "film_work": [film("a"), film("b", modified=None)],
            "person": people(
                p="Ann Camp",
                q=" ann  cmap",
                r="Ann Cmaps",
                s="Ann Camp",
                t="Al Li",
                u="Al Li",
            ),
            CREDITS: [
                *(("a", person_id, None) for person_id in "pqtu"),
                *(("b", person_id, "actor") for person_id in "qr"),
                *(("unknown", person_id, "actor") for person_id in "ps"),
            ],
        },
        "id canonical_id group_size",
        [("p", "p", 3), ("q", "p", 3), ("r", "p", 3)],
    ),
    "repair_catalogue": Example(
        {
            "film_work": [film(UUID)],
            "person": people(p="Ann Camp", q="ann camp", n="N/A"),
            "genre": [(UUID, "Lower", T1), (UUID.upper(), "Upper", None)],
            CREDITS: [
                *[(UUID, "p", "actor")] * 2,
                (UUID.upper(), "p", "actor"),
                (UUID, "q", " Actor "),
                (UUID, "p", None),
                *[(UUID, "n", "actor")] * 2,
                (f"{UUID} ", "p", "actor"),
                (UUID, None, "actor"),
            ],
            GENRES: [(UUID, UUID.upper()), (UUID, "{" + UUID + "}"), (UUID, "unknown")],
        },
        "film_work_id person_id genre_id role source_rows mended_rows",
        [
            (UUID, "p", None, "actor", 4, 2),
            (UUID, "p", None, None, 1, 0),
            (UUID, None, UUID.upper(), None, 1, 0),
            (UUID, None, UUID, None, 1, 1),
        ],
    ),
    "sync_stream": Example(
        _ENTITY_CHANGE_TABLES,
        "id title",
        [("back", "New sun"), ("gone", "Late moon"), ("same", "Sun sun")],
    ),
    "stream_sync_all_changes": Example(
        TABLES,
        "id actors_names film_count",
        [
            ("f1", [], None),
            ("f2", ["Omar Leigh", "Ann Camp", "Omar Lee"], None),
            ("f4", [], None),
            ("f6", ["Omar Leigh"], None),
            ("f7", [], None),
            *(
                (person_id, None, count)
                for person_id, count in (("p1", 1), ("p2", 3), ("p3", 3), ("p4", 3))
            ),
            *((genre_id, None, None) for genre_id in ("g1", "g2", "g3")),
        ],
    ),
    "stream_genre_facet": Example(
        _LINK_CHANGE_TABLES,
        "genre_name old_count doc_count",
        [("Drama", 1, 2), ("War", 1, 0)],
    ),
    "stream_term_stats": Example(
        _ENTITY_CHANGE_TABLES, "term df total_tf", [("new", 1, 1), ("sun", 2, 3)]
    ),
    "stream_search_alerts": Example(
        _ENTITY_CHANGE_TABLES,
        "id first_change_id matching_changes",
        [("back", 2, 2), ("gone", 5, 1)],
    ),
    "stream_change_lag": Example(
        {
            "entity_changes": [
                entity_change(1, at(1), "genre", "g", modified=at(0)),
                entity_change(2, at(1, 1), "genre", "g", modified=at(0)),
                entity_change(3, at(60, -1), "genre", "g", modified=None),
                entity_change(4, at(60), "genre", "g", op="delete"),
                entity_change(5, at(120), "genre", "g", modified=at(120, 7)),
            ]
            * 2
        },
        "hour_start changes deletes undated late max_lag_micros",
        [
            (at(0), 3, 0, 1, 1, 60_000_001),
            (at(60), 1, 1, 0, 0, None),
            (at(120), 1, 0, 0, 0, -7),
        ],
    ),
    "stream_unnoticed_link_edits": Example(
        {
            "entity_changes": [
                entity_change(1, at(300), "film_work", "a", modified=None),
                entity_change(2, at(300), "person", "a"),
                entity_change(3, at(62), "film_work", "a"),
            ],
            "link_changes": [
                link_change(1, at(57), "insert", "a"),
                link_change(2, at(57, -1), "insert", "a"),
                link_change(3, at(67, 1), "delete", "a"),
                link_change(4, at(62), "insert", None),
                link_change(5, at(300), "insert", "a"),
                link_change(6, at(67), "delete", "a"),
            ],
        },
        "change_id film_work_id",
        [(2, "a"), (3, "a"), (4, None), (5, "a")],
    ),
}
