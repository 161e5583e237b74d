"""Clean the catalogue: normalise link keys and roles, merge duplicate people, drop placeholders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue
from filmloom.functions.values import canonical_uuid
from filmloom.keys import filter_by_keys, exclude_by_keys
from filmloom.operators.names import find_duplicate_groups
from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.schemas import LINK_TABLES, PLACEHOLDER
from filmloom.scratch import materialize

_IS_PLACEHOLDER = f"full_name <=> '{PLACEHOLDER}'"


def person_merges(catalogue: Catalogue) -> DataFrame:
    """Return ``(id, canonical_id)`` for each person who is merged into another."""
    return (
        find_duplicate_groups(catalogue)
        .filter("id != canonical_id")
        .select("id", "canonical_id")
    )


def get_remaining_people(catalogue: Catalogue, merges: DataFrame) -> DataFrame:
    """Return the person table without placeholders or merged duplicates."""
    return exclude_by_keys(
        catalogue.person.filter(f"NOT {_IS_PLACEHOLDER}"), "id", merges
    )


def _build_id_aliases(links: DataFrame, key: str, entities: DataFrame) -> DataFrame:
    """Build a ``(key, id)`` lookup of every id and its non-canonical forms used in ``links``."""
    non_canonical = (
        links.select(key, canonical_uuid(key).alias("id"))
        .filter(f"{key} != id")
        .distinct()
    )
    repairable = filter_by_keys(
        exclude_by_keys(non_canonical, key, entities), "id", entities
    )
    return entities.selectExpr(f"id AS {key}", "id").union(repairable)


def classify_links(catalogue: Catalogue, table: str, merges: DataFrame) -> DataFrame:
    """Return each distinct row of a link table with its ``count`` and ``repaired`` link.

    A row that cannot be repaired has a ``reason``: ``null_key``, ``unknown_film``,
    ``unknown_target`` or ``placeholder_person``. Rows are deduplicated before any join.
    """
    links = catalogue[table]
    target_table = LINK_TABLES[table]
    target_key = f"{target_table}_id"
    films = _build_id_aliases(links, "film_work_id", catalogue.film_work).toDF(
        "film_work_id", "film"
    )
    targets = _build_id_aliases(links, target_key, catalogue[target_table])
    repaired_exprs = ["film AS film_work_id", f"target AS {target_key}"]
    if target_table == "person":
        people = targets.join(catalogue.person, "id").join(merges, "id", "left")
        targets = people.selectExpr(
            target_key, "coalesce(canonical_id, id)", _IS_PLACEHOLDER
        )
        repaired_exprs.append("lower(trim(role)) AS role")
    else:
        targets = targets.selectExpr(target_key, "id", "false")
    reason_expr = f"""CASE
        WHEN film_work_id IS NULL OR {target_key} IS NULL THEN 'null_key'
        WHEN film IS NULL THEN 'unknown_film'
        WHEN target IS NULL THEN 'unknown_target'
        WHEN is_placeholder THEN 'placeholder_person'
    END"""
    key_cols = ["film_work_id", "film", target_key, "target"]
    targets = targets.toDF(target_key, "target", "is_placeholder")
    return (
        pack_keys(links, key_cols)
        .groupBy(links.columns)
        .count()
        .join(materialize(pack_keys(films, key_cols)), "film_work_id", "left")
        .join(materialize(pack_keys(targets, key_cols)), target_key, "left")
        .transform(unpack_keys, key_cols)
        .selectExpr(
            *links.columns,
            "count",
            f"struct({', '.join(repaired_exprs)}) AS repaired",
            f"{reason_expr} AS reason",
        )
    )


def aggregate_repaired_links(classified_links: DataFrame) -> DataFrame:
    """Deduplicate repaired links, counting their ``source_rows`` and how many needed repair."""
    link_cols = classified_links.select("repaired.*").columns
    repair_count_expr = (
        f"if(repaired <=> struct({', '.join(link_cols)}), 0, count) AS mended"
    )
    valid_links = classified_links.filter("reason IS NULL").selectExpr(
        "repaired.*", "count", repair_count_expr
    )
    counts = [expr("sum(count) AS source_rows"), expr("sum(mended) AS mended_rows")]
    return unpack_keys(pack_keys(valid_links).groupBy(link_cols).agg(*counts))
