"""Extract document list entries as rows directly from the tables, without building documents."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.frames import quoted, run_concurrently, union_all
from filmloom.keys import filter_by_keys
from filmloom.operators.documents import film_links, person_links
from filmloom.operators.ordering import number_rows
from filmloom.operators.skew import HOT_KEY_THRESHOLD, split_skewed_credits
from filmloom.schemas import COLLECTIONS, ENTRY_LISTS, MOVIE_LISTS


def movie_entries(catalogue: Catalogue, lists: Collection[str]) -> DataFrame:
    """Return ``(id, list_name, element_id, name)`` for each entry in the given movie lists."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN array({quoted(name for name in lists if MOVIE_LISTS[name] == kind)})"
        for kind in sorted({MOVIE_LISTS[name] for name in lists})
    )
    links = film_links(catalogue.without_repeats(), lists)
    return links.join(catalogue.movie_keys(), "film_work_id").selectExpr(
        "film_work_id AS id",
        f"explode(CASE kind {when_clauses} END) AS list_name",
        "id AS element_id",
        "name",
    )


def movie_genres(catalogue: Catalogue) -> DataFrame:
    """Return one ``(id, genre_id, genre_name)`` row per movie and genre."""
    entries = movie_entries(catalogue, ["genre"])
    return entries.selectExpr("id", "element_id AS genre_id", "name AS genre_name")


def indexed_person_links(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, film_work_id, role)`` for each link included in a person document."""
    return filter_by_keys(
        person_links(catalogue), "id", filter_with_modified_time(catalogue.person)
    )


def person_entries(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, list_name, element_id, role)`` for each film in each person document."""
    # Wrap the role in a struct because collect_list drops nulls.
    return (
        indexed_person_links(catalogue)
        .groupBy("id", "film_work_id")
        .agg(expr("sort_array(collect_list(struct(role))).role AS role"))
        .selectExpr("id", "'films' AS list_name", "film_work_id AS element_id", "role")
    )


def documents_and_entries(catalogue: Catalogue) -> DataFrame:
    """Return one ``(index_name, id, is_entry)`` row per document and per nested entry."""
    person_films = person_links(catalogue).drop("role").distinct()
    sources = [
        *((name, catalogue.document_rows(name), False) for name in COLLECTIONS),
        ("movies", movie_entries(catalogue, ENTRY_LISTS), True),
        (
            "person",
            filter_by_keys(
                person_films, "id", filter_with_modified_time(catalogue.person)
            ),
            True,
        ),
    ]
    return union_all(
        df.selectExpr(f"'{name}' AS index_name", "id", f"{is_entry} AS is_entry")
        for name, df, is_entry in sources
    )


def nested_entries(catalogue: Catalogue, limit: int = HOT_KEY_THRESHOLD) -> DataFrame:
    """Return the entries of all nested lists with their zero-based ``list_position``.

    Films and people with at most ``limit`` credits have their lists numbered by a window function.
    Numbering of longer lists is distributed across tasks.
    """
    list_key = ["id", "list_name"]

    def number_with_window(entries: DataFrame) -> DataFrame:
        position_expr = (
            "bigint(row_number() OVER (PARTITION BY id, list_name ORDER BY element_id))"
        )
        return entries.withColumn("place", expr(position_expr))

    def number_with_skew_split(
        get_entries: Callable[[Catalogue], DataFrame], key: str
    ) -> DataFrame:
        regular, skewed = split_skewed_credits(catalogue, key, limit)
        numbered = [number_with_window(get_entries(regular))]
        if skewed is not None:
            numbered.append(
                number_rows(get_entries(skewed), list_key, ["element_id"], "place")
            )
        return union_all(numbered)

    cast_job = partial(
        number_with_skew_split,
        partial(movie_entries, lists=["actors", "writers"]),
        "film_work_id",
    )
    films_job = partial(number_with_skew_split, person_entries, "person_id")
    genres = number_with_window(movie_entries(catalogue, ["genre"]))
    return union_all(
        [genres, *run_concurrently(genres.sparkSession, [cast_job, films_job])]
    ).selectExpr(
        "if(list_name = 'films', 'person', 'movies') AS index_name",
        *list_key,
        "place - 1 AS list_position",
        "element_id",
        "name",
        "role",
    )
