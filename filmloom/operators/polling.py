"""Detect changes since the last sync by comparing ``modified`` timestamps with saved cursors."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.frames import quoted, union_all
from filmloom.keys import filter_by_keys, exclude_by_keys
from filmloom.operators.documents import build_collection, rebuild
from filmloom.schemas import COLLECTIONS, LINK_TABLES, SOURCE_TABLE
from filmloom.scratch import materialize


class Cursor(NamedTuple):
    """Identifies the sync cursor for one collection and source table."""

    index_name: str
    source_table: str


# State table keys for the five cursors.
STATE_KEYS = {
    Cursor("movies", "film_work"): "movies_index_modified_filmwork",
    Cursor("movies", "person"): "movies_index_modified_person",
    Cursor("movies", "genre"): "movies_index_modified_genre",
    Cursor("person", "person"): "person_index_modified",
    Cursor("genre", "genre"): "genre_index_modified",
}

FILM_CURSOR = Cursor("movies", "film_work")
RELATED_ENTITY_CURSORS = tuple(
    Cursor("movies", table) for table in LINK_TABLES.values()
)

# Cursor positions in epoch microseconds. A missing or None position precedes all timestamps.
Positions = Mapping[Cursor, int | None]


def read_positions(state: DataFrame, column: str = "modified") -> Positions:
    """Read cursor positions from a table with one row per ``state_key``, ignoring unknown keys."""
    cursor_rows = state.filter(f"state_key IN ({quoted(STATE_KEYS.values())})")
    saved_positions = dict(
        cursor_rows.selectExpr("state_key", f"unix_micros({column})").collect()
    )
    return {
        cursor: saved_positions.get(state_key)
        for cursor, state_key in STATE_KEYS.items()
    }


def _timestamp_expr(position: int | None) -> str:
    return f"timestamp_micros({'bigint(NULL)' if position is None else int(position)})"


def _is_changed(position: int | None) -> str:
    """Build a predicate for ``modified`` strictly after ``position``. It supports scan pushdown."""
    return (
        "modified IS NOT NULL"
        if position is None
        else f"modified > {_timestamp_expr(position)}"
    )


def changed_rows(
    catalogue: Catalogue, positions: Positions, cursor: Cursor
) -> DataFrame:
    """Return source rows modified after the cursor, including all that share a timestamp."""
    return catalogue[cursor.source_table].filter(_is_changed(positions.get(cursor)))


def get_changed_keys(
    catalogue: Catalogue, positions: Positions, cursors: Iterable[Cursor] = STATE_KEYS
) -> DataFrame:
    """Return ``(index_name, source_table, id, modified)`` for each cursor's changed rows."""
    return union_all(
        changed_rows(catalogue, positions, cursor).selectExpr(
            f"'{cursor.index_name}' AS index_name",
            f"'{cursor.source_table}' AS source_table",
            "id",
            "modified",
        )
        for cursor in cursors
    )


def compute_backlog(
    catalogue: Catalogue,
    positions: Positions,
    collections: Collection[str] = COLLECTIONS,
) -> DataFrame:
    """Return the pending row count and next position for each cursor of ``collections``."""

    def compute_cursor_backlog(cursor: Cursor) -> DataFrame:
        old_cursor_expr = _timestamp_expr(positions.get(cursor))
        return changed_rows(catalogue, positions, cursor).selectExpr(
            f"'{STATE_KEYS[cursor]}' AS state_key",
            f"'{cursor.index_name}' AS index_name",
            f"'{cursor.source_table}' AS source_table",
            f"{old_cursor_expr} AS old_cursor",
            "count(*) AS changed_rows",
            f"coalesce(max(modified), {old_cursor_expr}) AS new_cursor",
        )

    return union_all(
        compute_cursor_backlog(cursor)
        for cursor in STATE_KEYS
        if cursor.index_name in collections
    )


def get_changed_entity_links(catalogue: Catalogue, positions: Positions) -> DataFrame:
    """Return ``(source_table, id, film_work_id)`` for each link of a changed person or genre."""

    def get_links(link_table: str, table: str) -> DataFrame:
        changed = changed_rows(catalogue, positions, Cursor("movies", table))
        return catalogue.rows_with(link_table, f"{table}_id", changed).selectExpr(
            f"'{table}' AS source_table", f"{table}_id AS id", "film_work_id"
        )

    return union_all(
        get_links(link_table, table) for link_table, table in LINK_TABLES.items()
    )


def get_changed_films(catalogue: Catalogue, positions: Positions) -> DataFrame:
    """Return one row per film to rebuild, changed either directly or via a person or genre."""
    affected_films = (
        get_changed_entity_links(catalogue, positions)
        .groupBy(expr("film_work_id AS id"))
        .agg(
            expr("bool_or(source_table = 'person') AS by_person"),
            expr("bool_or(source_table = 'genre') AS by_genre"),
        )
    )
    return (
        filter_with_modified_time(catalogue.film_work)
        .selectExpr(
            "id", "modified", f"{_is_changed(positions.get(FILM_CURSOR))} AS direct"
        )
        .join(affected_films, "id", "left")
        .selectExpr(
            "id",
            "modified",
            "direct",
            "NOT direct AND by_person IS TRUE AS via_person",
            "NOT direct AND by_genre IS TRUE AS via_genre",
        )
        .filter("direct OR via_person OR via_genre")
    )


def compute_fanout(catalogue: Catalogue, positions: Positions) -> DataFrame:
    """Count the synced films each changed person or genre affects, in total and exclusively."""
    entity_key = ["source_table", "id"]
    synced_films = filter_with_modified_time(catalogue.film_work).filter(
        f"NOT {_is_changed(positions.get(FILM_CURSOR))}"
    )
    links = get_changed_entity_links(catalogue, positions).distinct()
    causes = filter_by_keys(links, "film_work_id", synced_films)
    sole_causes = (
        causes.groupBy("film_work_id")
        .agg(
            expr("count(*) AS causes"),
            *(expr(f"max({name}) AS {name}") for name in entity_key),
        )
        .filter("causes = 1")
    )
    counts = (
        union_all([causes, sole_causes])
        .groupBy(entity_key)
        .agg(
            expr("count_if(causes IS NULL) AS films"),
            expr("count(causes) AS sole_cause"),
        )
    )
    changed = get_changed_keys(catalogue, positions, RELATED_ENTITY_CURSORS).drop(
        "index_name"
    )
    return changed.join(counts, entity_key, "left").fillna(0)


def due_part(catalogue: Catalogue, positions: Positions, index_name: str) -> Catalogue:
    """Return the subset of the catalogue that must be read to sync one collection."""
    cursors = [cursor for cursor in STATE_KEYS if cursor.index_name == index_name]
    return catalogue.due_part(
        index_name, {c.source_table: positions.get(c) for c in cursors}
    )


def build_changed_documents(
    catalogue: Catalogue, positions: Positions, index_name: str
) -> DataFrame:
    """Build the complete documents needed to bring a collection up to date."""
    catalogue = due_part(catalogue, positions, index_name)
    primary_cursor = Cursor(index_name, SOURCE_TABLE[index_name])
    if positions.get(primary_cursor) is None:
        return build_collection(catalogue, index_name)
    ids = changed_rows(catalogue, positions, primary_cursor).select("id")
    if index_name == "movies":
        affected_ids = get_changed_entity_links(catalogue, positions).select(
            "film_work_id"
        )
        ids = materialize(ids.union(affected_ids).distinct())
    return rebuild(catalogue, index_name, ids)


def sync_input(catalogue: Catalogue, positions: Positions) -> Catalogue:
    """Return exactly the source rows needed to sync from ``positions``, preserving duplicates.

    These are the pending films with all their links, people and genres; the pending people with
    all their links; and every other person or genre modified after one of its cursors.
    """
    subsets = {name: due_part(catalogue, positions, name) for name in COLLECTIONS}
    movies = subsets["movies"]
    film_ids = materialize(get_changed_films(movies, positions).select("id"))
    film_subset = movies.narrowed("movies", film_ids)

    def get_pending_rows(table: str) -> DataFrame:
        return changed_rows(subsets[table], positions, Cursor(table, table))

    def get_required_entities(link_table: str, table: str) -> DataFrame:
        changed_ids = changed_rows(movies, positions, Cursor("movies", table)).select(
            "id"
        )
        required_ids = changed_ids.union(
            film_subset[link_table].select(f"{table}_id")
        ).distinct()
        movie_entities = filter_by_keys(movies[table], "id", required_ids)
        return exclude_by_keys(movie_entities, "id", get_pending_rows(table)).union(
            get_pending_rows(table)
        )

    person_links = subsets["person"].rows_with(
        "person_film_work", "person_id", get_pending_rows("person")
    )
    credits = film_subset.person_film_work.union(
        exclude_by_keys(person_links, "film_work_id", film_ids)
    )
    entities = {
        table: get_required_entities(link_table, table)
        for link_table, table in LINK_TABLES.items()
    }
    return film_subset.replacing(person_film_work=credits, **entities)
