"""Extract searchable text from the collections as ``(*UNIT_KEY, text)`` rows.

A *unit* is one text field of a document or of an entry in a nested list. Its ``element_id`` is the
entry's id, or empty for top-level fields. A list of strings, such as actor names, is a single unit.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.frames import quoted, union_all
from filmloom.keys import filter_by_keys, sifted
from filmloom.operators.documents import Collections, build_film_lists
from filmloom.operators.entries import (
    indexed_person_links,
    movie_entries,
    person_entries,
)
from filmloom.schemas import ENTRY_LISTS, LISTED_ROLES, MOVIE_LISTS, TEXT_FIELDS
from filmloom.scratch import materialize

UNIT_KEY = ["index_name", "id", "field", "element_id"]

# Text fields by collection name.
Fields = Mapping[str, Sequence[str]]

_ROLE_FIELD = "films.role"


def _root_field(field: str) -> str:
    return field.partition(".")[0]


def is_from_credits(field: str) -> bool:
    """Return whether a text field is derived from the film-person link table."""
    return field == _ROLE_FIELD or MOVIE_LISTS.get(_root_field(field)) in LISTED_ROLES


def filter_fields(fields: Fields, predicate: Callable[[str], bool]) -> Fields:
    """Return the fields that match ``predicate``, omitting collections with no matches."""
    filtered = {
        index_name: list(filter(predicate, names))
        for index_name, names in fields.items()
    }
    return {index_name: names for index_name, names in filtered.items() if names}


def _units_expr(field: str) -> str:
    def build_unit_struct(element_id_expr: str, strings_expr: str) -> str:
        text_expr = f"concat_ws(' ', {strings_expr})"
        return f"struct('{field}' AS field, {element_id_expr} AS element_id, {text_expr} AS text)"

    root_field, _, nested_field = field.partition(".")
    if nested_field:
        return f"transform(coalesce({root_field}, array()), e -> {build_unit_struct('e.id', f'e.{nested_field}')})"
    return f"array({build_unit_struct(repr(''), field)})"


def extract_document_units(
    collections: Collections, fields: Fields = TEXT_FIELDS
) -> DataFrame:
    """Extract units from already built documents in a single pass over each collection."""
    return union_all(
        documents.selectExpr(
            f"'{index_name}' AS index_name",
            "id",
            f"inline(concat({', '.join(map(_units_expr, fields[index_name]))}))",
        )
        for index_name, documents in collections.items()
    ).filter("text != ''")


def diff_units(old: Collections, new: Collections) -> DataFrame:
    """Return removed unit texts with ``sign`` -1 and added unit texts with ``sign`` 1.

    Most units of an updated document are unchanged. They cancel out when aggregated by a 128-bit
    SHA-256 prefix, so very few of their texts and keys are shuffled.
    """

    def compute_net_changes(df: DataFrame, *key_columns: str) -> DataFrame:
        return (
            df.groupBy(*key_columns).agg(expr("sum(sign) AS sign")).filter("sign != 0")
        )

    digest_expr = (
        f"unhex(left(sha2(to_json(array({', '.join(UNIT_KEY)}, text)), 256), 32))"
    )
    signed_units = (
        extract_document_units(old)
        .selectExpr("*", "-1 AS sign")
        .union(extract_document_units(new).selectExpr("*", "1 AS sign"))
        .withColumn("digest", expr(digest_expr))
    )
    changed_digests = materialize(
        compute_net_changes(signed_units, "digest").selectExpr("digest AS id")
    )
    return compute_net_changes(
        sifted(signed_units, "digest", changed_digests), *UNIT_KEY, "text"
    )


def _extract_scalar_fields(catalogue: Catalogue, fields: Fields) -> list[DataFrame]:
    """Extract units for the fields that map directly to source columns."""
    scalar_fields = filter_fields(
        fields,
        lambda field: field != _ROLE_FIELD and _root_field(field) not in MOVIE_LISTS,
    )
    return [
        catalogue.document_rows(index_name)
        .unpivot("id", names, "field", "text")
        .selectExpr(
            f"'{index_name}' AS index_name", "id", "field", "'' AS element_id", "text"
        )
        for index_name, names in scalar_fields.items()
    ]


def _get_list_fields(fields: Fields) -> list[str]:
    return [
        field for field in fields.get("movies", ()) if _root_field(field) in MOVIE_LISTS
    ]


def _build_role_texts(df: DataFrame, element_id_column: str) -> DataFrame:
    return df.selectExpr(
        "'person' AS index_name",
        "id",
        f"'{_ROLE_FIELD}' AS field",
        f"{element_id_column} AS element_id",
        "concat_ws(' ', role) AS text",
    )


def extract_catalogue_units(
    catalogue: Catalogue, fields: Fields = TEXT_FIELDS
) -> DataFrame:
    """Extract units directly from the catalogue, aggregating only the lists named in ``fields``."""
    unit_dfs = _extract_scalar_fields(catalogue, fields)
    if list_fields := _get_list_fields(fields):
        film_lists = build_film_lists(
            catalogue, [_root_field(field) for field in list_fields]
        )
        movies = filter_by_keys(
            film_lists, "id", filter_with_modified_time(catalogue.film_work)
        )
        unit_dfs.append(
            extract_document_units({"movies": movies}, {"movies": list_fields})
        )
    if _ROLE_FIELD in fields.get("person", ()):
        unit_dfs.append(_build_role_texts(person_entries(catalogue), "element_id"))
    return union_all(unit_dfs).filter("text IS NOT NULL")


def extract_catalogue_strings(
    catalogue: Catalogue, fields: Fields = TEXT_FIELDS
) -> DataFrame:
    """Like `extract_catalogue_units`, but one row per non-null string, with no list aggregation."""
    string_dfs = _extract_scalar_fields(catalogue, fields)
    if list_fields := _get_list_fields(fields):
        is_nested = f"list_name IN ({quoted(ENTRY_LISTS)})"
        string_dfs.append(
            movie_entries(
                catalogue, [_root_field(field) for field in list_fields]
            ).selectExpr(
                "'movies' AS index_name",
                "id",
                f"if({is_nested}, list_name || '.name', list_name) AS field",
                f"if({is_nested}, element_id, '') AS element_id",
                "name AS text",
            )
        )
    if _ROLE_FIELD in fields.get("person", ()):
        links = indexed_person_links(catalogue).filter("role IS NOT NULL")
        string_dfs.append(_build_role_texts(links, "film_work_id"))
    return union_all(string_dfs).filter("text IS NOT NULL")
