"""A small synthetic catalogue. ``f9``, ``p9`` and ``g9`` are intentional orphaned foreign keys."""

from datetime import UTC, datetime, timedelta

from filmloom.operators.polling import STATE_KEYS

T1, T2, T3, T4 = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2, 3, 4))
LOG_START = datetime(2024, 3, 1, tzinfo=UTC)


def at(minutes: float, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from the start of the change logs."""
    return LOG_START + timedelta(minutes=minutes, microseconds=micros)


def entity_change(
    change_id: int,
    commit_time: datetime,
    table: str,
    entity_id: str,
    op="upsert",
    **fields
) -> dict:
    """Build an entity change log row. For upserts, ``modified`` defaults to the commit time."""
    row = {
        "change_id": change_id,
        "committed_at": commit_time,
        "table_name": table,
        "op": op,
        "id": entity_id,
    }
    return row | ({"modified": commit_time} if op == "upsert" else {}) | fields


def link_change(
    change_id: int, commit_time: datetime, op: str, film_id: str | None, **fields
) -> dict:
    """Build a change log row for a genre link if ``genre_id`` is given, else a person link."""
    table = "genre_film_work" if "genre_id" in fields else "person_film_work"
    row = {
        "change_id": change_id,
        "committed_at": commit_time,
        "table_name": table,
        "op": op,
    }
    return row | {"film_work_id": film_id} | fields


def search_request(
    request_id: int, kind: str, query_text=None, field=None, index="movies", must=None
) -> tuple:
    """Build a search request row. ``must`` is a list of ``(field, query_text)`` pairs."""
    clauses = must and [
        pair and {"field": pair[0], "query_text": pair[1]} for pair in must
    ]
    return request_id, kind, index, field, query_text, clauses


TABLES = {
    "film_work": [
        ("f1", "Star Camp", "Lucas's campers are camping", 8.6, T1),
        ("f2", "Война и мир", None, None, T2),
        ("f3", "The Lamp", "N/A", 5.0, T2),
        ("f4", "Empty", "cmap", 7.1, T4),
        ("f5", "Undated", None, 1.0, None),
    ],
    "person": [
        ("p1", "Omar Camp", T1),
        ("p2", "Omar Lee", T1),
        ("p3", "Ann Camp", T3),
        ("p4", "Omar Lee", T1),
        ("p5", "Sam Idle", T3),
    ],
    "genre": [("g1", "Drama", T1), ("g2", "Sci-Fi", T3), ("g3", "Unused", T1)],
    "person_film_work": [
        ("f1", "p1", "actor"),
        ("f1", "p1", "actor"),
        ("f1", "p1", "director"),
        ("f1", "p3", "writer"),
        ("f2", "p4", "actor"),
        ("f2", "p3", "actor"),
        ("f2", "p2", "actor"),
        ("f3", "p2", "producer"),
        ("f3", "p4", None),
        ("f3", "p9", "actor"),
        ("f5", "p3", "actor"),
        ("f9", "p4", "writer"),
    ],
    "genre_film_work": [("f1", "g2"), ("f1", "g1"), ("f2", "g1"), ("f3", "g9")],
    "entity_changes": [
        entity_change(
            1, at(0), "film_work", "f6", title="Night Star", description="stars at war"
        ),
        entity_change(
            2, at(8), "film_work", "f6", title="Night Train", description="stars at war"
        ),
        entity_change(3, at(16), "film_work", "f6", title="Night Camp"),
        entity_change(4, at(20), "person", "p2", full_name="Omar Leigh"),
        entity_change(5, at(70), "film_work", "f3", title="The Lamp", rating=6.0),
        entity_change(6, at(75), "film_work", "f3", op="delete"),
        entity_change(7, at(130), "genre", "g2", name="Science Fiction", modified=T1),
        entity_change(8, at(140), "person", "p5", op="delete"),
        entity_change(9, at(150), "film_work", "f7", title="Backdated", modified=T2),
    ],
    "link_changes": [
        link_change(1, at(-2), "insert", "f6", genre_id="g1"),
        link_change(2, at(18), "insert", "f6", person_id="p2", role="actor"),
        link_change(3, at(40), "insert", "f4", genre_id="g3"),
        link_change(4, at(50), "delete", "f4", genre_id="g3"),
        link_change(5, at(60), "delete", "f1", person_id="p1", role="actor"),
        link_change(6, at(90), "delete", "f2", genre_id="g1"),
        link_change(7, at(95), "insert", "f4", genre_id="g2"),
    ],
    "load_queue": [
        (1, at(0), "genre", '{"id": "g1", "name": "First"}'),
        (2, at(1), "genre", '{"id": "g1", "name": 2}'),
        (3, at(2), "genre", '{"id": "g1", "name": "Last"}'),
        (
            4,
            at(3),
            "movies",
            '{"id": "f1", "title": "Queued", "director": ["A", null, "A"]}',
        ),
        (5, at(4), "movies", '{"id": "f1", "modified": "2024"}'),
        (6, at(5), "person", '{"id": "p7", "films": [{"id": "f1"}]}'),
    ],
    "sync_state": [(key, T2) for key in STATE_KEYS.values()],
    "search_requests": [
        search_request(1, "nested", must=[("actors.name", "Omar Camp")]),
        search_request(
            2, "nested", must=[("actors.name", "Omar"), ("actors.name", "Camp")]
        ),
        search_request(
            3, "must", must=[("actors_names", "Omar"), ("actors_names", "Camp")]
        ),
        search_request(4, "fuzzy", "camp"),
        search_request(5, "match", "войны", "title"),
        search_request(6, "match", "the и", "title"),
        search_request(7, "query_string", "N//A"),
        search_request(8, "query_string", "f4"),
        search_request(9, "multi_match", "drama"),
        search_request(10, "match", "STARS", "title"),
        search_request(11, "term", "f1", "id"),
        search_request(
            12, "nested", index="person", must=[("films.role", "producers")]
        ),
    ],
    "stop_words": [
        ("the", "en"),
        ("a", "en"),
        ("are", "en"),
        ("at", "en"),
        ("и", "ru"),
    ],
}
