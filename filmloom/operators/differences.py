"""Compare two snapshots of a collection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.schemas import DOCUMENT_SCHEMAS, DOUBLE

_ACTION = "if(count(old) = 0, 'create', if(count(new) = 0, 'delete', 'update'))"


def _field_fingerprint_sql(field: StructField) -> str:
    """Return SQL for a field's SHA-256 truncated to 128 bits. Doubles and nulls are not hashed."""
    if field.dataType == DOUBLE:
        return field.name
    digest_sql = f"unhex(left(sha2(to_json(struct({field.name})), 256), 32))"
    return f"if({field.name} IS NULL, NULL, {digest_sql}) AS {field.name}"


def diff_documents(old: DataFrame, new: DataFrame, index_name: str) -> DataFrame:
    """Return ``(id, action, fields)`` for each document that differs between two snapshots.

    ``action`` is the ``create``, ``update`` or ``delete`` that turns old into new, and ``fields``
    lists the names of the fields that an update changes. People are compared segment by segment,
    so no task has to hold a very large document. Only field fingerprints are shuffled.
    """
    fields = sorted(DOCUMENT_SCHEMAS[index_name].names[1:])
    segment_exprs = (
        ["coalesce(_segment, 0) AS segment"] if index_name == "person" else []
    )
    fingerprints_sql = ", ".join(
        _field_fingerprint_sql(DOCUMENT_SCHEMAS[index_name][name]) for name in fields
    )
    old, new = (
        pack_keys(
            df.selectExpr("id", *segment_exprs, f"struct({fingerprints_sql}) AS {side}")
        )
        for side, df in (("old", old), ("new", new))
    )
    changed_sql = ", ".join(
        f"if(bool_and(old.{f} <=> new.{f}), NULL, '{f}')" for f in fields
    )
    return (
        old.join(new, old.columns[:-1], "full")
        .groupBy("id")
        .agg(
            expr(f"{_ACTION} AS action"),
            expr(f"array_compact(array({changed_sql})) AS fields"),
        )
        .filter("action != 'update' OR size(fields) > 0")
        .transform(unpack_keys)
    )
