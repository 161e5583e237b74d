"""Normalise documents into the five catalogue tables, reversing the document build."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from filmloom.catalogue import Catalogue
from filmloom.frames import union_all
from filmloom.operators.documents import Collections
from filmloom.operators.ordering import top_per_group
from filmloom.schemas import ENTRY_LISTS, NAME_FIELD


def _entries(movies: DataFrame, *lists: str) -> DataFrame:
    """Explode ``lists`` into ``(film_work_id, role, id, name)``, dropping entries without an id.

    Each row also carries its movie's ``_seq_no`` and ``modified``.
    """
    return union_all(
        movies.selectExpr(
            "id AS film_work_id",
            f"'{ENTRY_LISTS[name]}' AS role",
            f"inline({name})",
            "_seq_no",
            "modified",
        )
        for name in lists
    ).filter("id != ''")


def _resolve_entity_names(
    documents: DataFrame, entries: DataFrame, name_field: str
) -> DataFrame:
    """Return one name per id: from its own document, or else the latest movie that lists it."""
    own_names = documents.selectExpr(
        "id", f"{name_field} AS name", "modified", "true AS is_own"
    )
    candidates = union_all(
        [own_names, entries.select("id", "name", "modified", "_seq_no")]
    )
    order = [desc("is_own"), desc("_seq_no"), asc_nulls_last("name")]
    resolved = top_per_group(candidates, ["id"], order, 1, "rank")
    return resolved.selectExpr("id", f"name AS {name_field}", "modified")


def documents_to_catalogue(documents: Collections) -> Catalogue:
    """Derive the catalogue tables from complete documents with ``_seq_no`` and ``modified``.

    Credits come from both movie and person documents, and links are deduplicated. A person's film
    without roles becomes a credit with a null role. Name-only lists have no ids and are ignored.
    """
    movies = documents["movies"]
    entity_entries = {
        "person": _entries(movies, "actors", "writers"),
        "genre": _entries(movies, "genre"),
    }
    person_credits = (
        documents["person"]
        .selectExpr("id AS person_id", "inline(films)")
        .filter("id != ''")
        .selectExpr("id AS film_work_id", "person_id", "explode_outer(role) AS role")
    )
    movie_credits = entity_entries["person"].selectExpr(
        "film_work_id", "id AS person_id", "role"
    )
    tables = {
        "film_work": movies.selectExpr(
            "id", "title", "description", "imdb_rating AS rating", "modified"
        ),
        "person_film_work": movie_credits.union(person_credits).distinct(),
        "genre_film_work": entity_entries["genre"]
        .selectExpr("film_work_id", "id AS genre_id")
        .distinct(),
    }
    for name, entries in entity_entries.items():
        tables[name] = _resolve_entity_names(documents[name], entries, NAME_FIELD[name])
    return Catalogue(tables.__getitem__)
