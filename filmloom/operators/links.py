"""Validate referential integrity and key formats in the link tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, isnotnull, isnull

from filmloom.catalogue import Catalogue
from filmloom.frames import quoted, union_all
from filmloom.functions.values import canonical_uuid
from filmloom.operators.skew import repeat_rows
from filmloom.schemas import ENTITY_TABLES, LINK_TABLES, LISTED_ROLES
from filmloom.scratch import materialize


def with_link_endpoint_flags(
    catalogue: Catalogue, table: str, links: DataFrame
) -> DataFrame:
    """Add ``film_dated`` and ``target_dated``; each is null if the referenced row is missing."""
    for entity_table, flag in (
        ("film_work", "film_dated"),
        (LINK_TABLES[table], "target_dated"),
    ):
        endpoints = catalogue[entity_table].selectExpr(
            f"id AS {entity_table}_id", f"modified IS NOT NULL AS {flag}"
        )
        links = links.join(endpoints, f"{entity_table}_id", "left")
    return links


def find_invalid_links(catalogue: Catalogue) -> DataFrame:
    """Return rows of both link tables that add nothing to a movie, with the reason in ``status``.

    Duplicate rows are grouped and classified once, then expanded back into individual rows.
    """

    def classify_links(table: str) -> DataFrame:
        links = catalogue[table]
        has_listed_role = (
            f"role IN ({quoted(LISTED_ROLES)})" if "role" in links.columns else "true"
        )
        status_expr = f"""CASE
            WHEN film_work_id IS NULL OR {LINK_TABLES[table]}_id IS NULL THEN 'null_key'
            WHEN film_dated IS NULL THEN 'unknown_film'
            WHEN target_dated IS NULL THEN 'unknown_target'
            WHEN NOT film_dated THEN 'undated_film'
            WHEN {has_listed_role} THEN 'repeated'
            ELSE 'other_role'
        END"""
        return (
            with_link_endpoint_flags(
                catalogue, table, links.groupBy(links.columns).count()
            )
            .selectExpr(
                f"'{table}' AS table_name",
                *links.columns,
                f"{status_expr} AS status",
                "count",
            )
            .withColumn("count", expr("if(status = 'repeated', count - 1, count)"))
            .filter("count > 0")
        )

    return repeat_rows(union_all(map(classify_links, LINK_TABLES)), "count")


def _key_columns(table: str) -> list[str]:
    return ["film_work_id", f"{LINK_TABLES[table]}_id"]


def split_by_key_validity(
    catalogue: Catalogue, table: str
) -> tuple[DataFrame, DataFrame]:
    """Split a link table into rows with canonicalised UUID keys and rows with a malformed key."""
    keys = {key: canonical_uuid(key) for key in _key_columns(table)}
    is_malformed = greatest(
        *(isnotnull(key) & isnull(uuid) for key, uuid in keys.items())
    )
    return catalogue[table].filter(~is_malformed).withColumns(keys), catalogue[
        table
    ].filter(is_malformed)


def uncanonical_keys(catalogue: Catalogue) -> DataFrame:
    """Report each non-canonical link key's canonical UUID, row count and whether it resolves."""
    keys = union_all(
        catalogue[table]
        .selectExpr(f"'{table}' AS table_name", "*")
        .unpivot("table_name", _key_columns(table), "column_name", "raw_key")
        for table in LINK_TABLES
    )
    report = materialize(
        keys.withColumn("canonical", canonical_uuid("raw_key"))
        .filter("NOT raw_key <=> canonical")
        .groupBy("table_name", "column_name", "raw_key", "canonical")
        .agg(expr("count(*) AS link_rows"))
    )
    ids = union_all(
        catalogue[table].selectExpr(f"'{table}_id' AS column_name", "id AS canonical")
        for table in ENTITY_TABLES
    )
    resolved = ids.join(report, ids.columns, "left_semi").selectExpr(
        "*", "true AS resolves"
    )
    return (
        report.join(resolved, ids.columns, "left")
        .select(*report.columns, "resolves")
        .fillna(False)
    )
