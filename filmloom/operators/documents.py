"""Denormalise the catalogue into movie, person and genre documents."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.frames import quoted, union_all
from filmloom.keys import filter_by_keys, exclude_by_keys, sifted
from filmloom.operators.skew import HOT_KEY_THRESHOLD, find_hot_keys
from filmloom.packed_keys import pack_keys, unpack_keys, unpacked
from filmloom.schemas import DOCUMENT_SCHEMAS, LISTED_ROLES, MOVIE_LISTS, NAME_LISTS

# Document rows by collection name.
Collections = Mapping[str, DataFrame]


def film_credits(
    catalogue: Catalogue, roles: Collection[str] = LISTED_ROLES
) -> DataFrame:
    """Return ``(film_work_id, kind, id, name)`` for links to existing people in the given roles."""
    links = catalogue.person_film_work.filter(f"role IN ({quoted(roles)})")
    return links.join(catalogue.person, expr("person_id = id")).selectExpr(
        "film_work_id", "role AS kind", "id", "full_name AS name"
    )


def film_genres(catalogue: Catalogue) -> DataFrame:
    """Return ``(film_work_id, kind, id, name)`` for links to existing genres."""
    return catalogue.genre_film_work.join(
        catalogue.genre, expr("genre_id = id")
    ).selectExpr("film_work_id", "'genre' AS kind", "id", "name")


def film_links(catalogue: Catalogue, lists: Collection[str] = MOVIE_LISTS) -> DataFrame:
    """Union the `film_credits` and `film_genres` needed for the given movie list fields."""
    kinds = {MOVIE_LISTS[name] for name in lists}
    roles = sorted(kinds - {"genre"})
    credits = [film_credits(catalogue, roles)] if roles else []
    return union_all(credits + ([film_genres(catalogue)] if "genre" in kinds else []))


def aggregate_film_links(
    links: DataFrame,
    lists: Collection[str],
    *group_cols: str,
    carried: Collection[str] = (),
) -> DataFrame:
    """Aggregate `film_links` by film ``id`` and ``group_cols`` into lists sorted by entry id.

    Entry ids are returned as strings even if they were packed. Columns in ``carried`` are passed
    through, and each must be non-null in at most one row per group.
    """
    entry_id_sql = unpacked("e.id") if ("id", "binary") in links.dtypes else "e.id"
    entry_sql = f"struct({entry_id_sql} AS id, e.name AS name, e.kind AS kind)"
    entries_sql = f"sort_array(transform(collect_set(struct(kind, id, name)), e -> {entry_sql})) AS entries"

    def build_list_sql(name: str) -> str:
        element_sql = (
            "e.name" if name in NAME_LISTS else "struct(e.id AS id, e.name AS name)"
        )
        filtered_sql = f"filter(entries, e -> e.kind = '{MOVIE_LISTS[name]}')"
        return f"transform({filtered_sql}, e -> {element_sql}) AS {name}"

    return (
        links.groupBy("film_work_id", *group_cols)
        .agg(
            expr(entries_sql),
            *(expr(f"first({name}, true) AS {name}") for name in carried),
        )
        .selectExpr(
            "film_work_id AS id", *group_cols, *carried, *map(build_list_sql, lists)
        )
    )


def build_film_lists(
    catalogue: Catalogue, lists: Collection[str] = MOVIE_LISTS
) -> DataFrame:
    """Build one row per linked film ``id`` with the given list fields.

    Credits and genres are unioned rather than joined, which avoids a people-by-genres fan-out and
    builds all lists in one shuffle. Links are deduplicated before that shuffle.
    """
    return aggregate_film_links(film_links(catalogue, lists), lists)


def movie_field_exprs() -> list[str]:
    """Return SQL for a movie's fields from a film row and its lists. Null lists become empty."""
    overrides = {name: f"coalesce({name}, array())" for name in MOVIE_LISTS}
    overrides["imdb_rating"] = "rating"
    return [
        f"{overrides.get(name, name)} AS {name}"
        for name in DOCUMENT_SCHEMAS["movies"].names
    ]


def build_movies(catalogue: Catalogue) -> DataFrame:
    """Build one document per film with a modified time, including its genres and people.

    Lists may be empty but are never null.
    """
    catalogue = catalogue.packed()
    films = filter_with_modified_time(catalogue.film_work).join(
        build_film_lists(catalogue), "id", "left"
    )
    return unpack_keys(films).selectExpr(*movie_field_exprs())


def person_links(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, film_work_id, role)`` for links with non-null ids, including orphaned links."""
    links = catalogue.person_film_work.filter(
        "person_id IS NOT NULL AND film_work_id IS NOT NULL"
    )
    return links.withColumnRenamed("person_id", "id")


def aggregate_person_films(links: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `person_links` into sorted ``films``, each with all its roles, nulls first.

    The links are sorted as one array and then split at film boundaries, which avoids a second
    aggregation by film. The person's ``id`` is returned packed.
    """
    is_boundary_sql = "NOT get(links, at).id <=> get(links, at - 1).id"
    roles_sql = "transform(sequence(cuts[n - 1], cuts[n] - 1), at -> links[at].role)"
    film_sql = f"struct(links[cuts[n - 1]].id AS id, {roles_sql} AS role)"
    unpack_link_sql = (
        f"link -> struct({unpacked('link.film_work_id')} AS id, link.role AS role)"
    )
    sorted_links_sql = f"sort_array(transform(collect_list(struct(film_work_id, role)), {unpack_link_sql}))"
    return (
        pack_keys(links)
        .groupBy(*group_cols)
        .agg(expr(f"{sorted_links_sql} AS links"))
        .selectExpr(
            "*", f"filter(sequence(0, size(links)), at -> {is_boundary_sql}) AS cuts"
        )
        .selectExpr(
            *group_cols,
            f"transform(sequence(1, size(cuts) - 1), n -> {film_sql}) AS films",
        )
    )


def _build_unsegmented_people(people: DataFrame, links: DataFrame) -> DataFrame:
    with_films = unpack_keys(
        pack_keys(people).join(aggregate_person_films(links, "id"), "id", "left")
    )
    return with_films.selectExpr("id", "full_name", "coalesce(films, array()) AS films")


def _build_person_segments(
    people: DataFrame, links: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    segment_key = ["id", "segment"]
    links = links.join(hot_keys, "id", "left").selectExpr(
        *links.columns, "pmod(xxhash64(film_work_id), coalesce(segments, 1)) AS segment"
    )
    return (
        people.join(hot_keys, "id", "left")
        .selectExpr("*", "explode(sequence(0L, coalesce(segments, 1) - 1)) AS segment")
        .transform(pack_keys)
        .join(aggregate_person_films(links, *segment_key), segment_key, "left")
        .transform(unpack_keys)
        .selectExpr(
            "id",
            "if(segment = 0, full_name, NULL) AS full_name",
            "coalesce(films, array()) AS films",
            "if(segments > 1, int(segment), NULL) AS _segment",
        )
    )


def _merge_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("id").agg(
        expr("max(full_name) AS full_name"),
        expr("sort_array(flatten(collect_list(films))) AS films"),
    )


def _find_skewed_people(links: DataFrame, segment_links: int) -> DataFrame | None:
    """Return ``(id, segments)`` for people with more than ``segment_links`` links, or None."""
    if (hot_keys := find_hot_keys(links, "id", segment_links)) is None:
        return None
    return hot_keys.selectExpr("id", f"int(ceil(count / {segment_links})) AS segments")


def build_people_in_segments(
    catalogue: Catalogue, segment_links: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build the `build_people` documents for storage, splitting oversized ones across rows.

    One placeholder person can account for a large share of all links, too many for a task or row.
    The rows of such a document are numbered by ``_segment``: each holds a subset of the films, and
    the first holds the name. All other documents are a single row with a null ``_segment``.
    Segmentation is deterministic, so equal documents can be compared row by row.
    """
    people = filter_with_modified_time(catalogue.person)
    links = person_links(catalogue)
    if (hot_keys := _find_skewed_people(links, segment_links)) is None:
        return _build_unsegmented_people(people, links).selectExpr(
            "*", "int(NULL) AS _segment"
        )
    return _build_person_segments(people, links, hot_keys)


def build_people(
    catalogue: Catalogue, segment_links: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Build one document per person with a modified time, listing their films and roles in each.

    Oversized documents are built in parallel segments, so a single task only has to merge them.
    """
    people = filter_with_modified_time(catalogue.person)
    links = person_links(catalogue)
    if (hot_keys := _find_skewed_people(links, segment_links)) is None:
        return _build_unsegmented_people(people, links)
    unsegmented = _build_unsegmented_people(
        exclude_by_keys(people, "id", hot_keys), exclude_by_keys(links, "id", hot_keys)
    )
    segments = _build_person_segments(
        filter_by_keys(people, "id", hot_keys),
        filter_by_keys(links, "id", hot_keys),
        hot_keys,
    )
    return unsegmented.union(_merge_segments(segments))


def build_genres(catalogue: Catalogue) -> DataFrame:
    """Build one document per genre with a modified time, even if no film references it."""
    return filter_with_modified_time(catalogue.genre).select("id", "name")


_BUILDERS = {
    "movies": build_movies,
    "person": build_people_in_segments,
    "genre": build_genres,
}


def build_collection(catalogue: Catalogue, index_name: str) -> DataFrame:
    """Build the rows to store for a collection."""
    return _BUILDERS[index_name](catalogue)


def rebuild(catalogue: Catalogue, index_name: str, ids: DataFrame) -> DataFrame:
    """Rebuild the documents with the given ids, filtering out other links before any shuffle."""
    subset = catalogue.narrowed(index_name, ids, spare_links=True)
    if index_name == "movies":
        # Filter on the packed id, which is also the join key for the lists, to share one shuffle.
        films = pack_keys(sifted(catalogue.film_work, "id", ids))
        subset = subset.replacing(
            film_work=filter_by_keys(films, "id", pack_keys(ids.select("id")))
        )
    return build_collection(subset, index_name)


def assemble_documents(df: DataFrame, index_name: str) -> DataFrame:
    """Return one row per document with just its schema fields, shuffling only segmented people."""
    fields = DOCUMENT_SCHEMAS[index_name].names
    if index_name != "person":
        return df.select(fields)
    merged = _merge_segments(df.filter("_segment IS NOT NULL"))
    return df.filter("_segment IS NULL").select(fields).union(merged)


def summarise_collections(collections: Collections, *extra_cols: str) -> DataFrame:
    """Union all collections, replacing each person's films with film and role counts.

    ``extra_cols`` names additional columns to include, which must exist in every collection.
    """
    people = (
        collections["person"]
        .groupBy("id", *extra_cols)
        .agg(
            expr("max(full_name) AS full_name"),
            expr("sum(array_size(films)) AS film_count"),
            expr("sum(array_size(flatten(array_compact(films.role)))) AS role_count"),
        )
    )
    projections = {
        "movies": (collections["movies"], DOCUMENT_SCHEMAS["movies"].names[1:]),
        "person": (people, ["full_name", "film_count", "role_count"]),
        "genre": (collections["genre"], ["name"]),
    }
    combined = union_all(
        df.selectExpr(f"'{index_name}' AS index_name", "id", *fields, *extra_cols)
        for index_name, (df, fields) in projections.items()
    )
    return combined.selectExpr(
        *(name for name in combined.columns if name not in extra_cols), *extra_cols
    )
