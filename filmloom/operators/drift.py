"""Detect drift between collections synced by polling and the source catalogue."""

from pyspark.sql import DataFrame

from filmloom.catalogue import Catalogue
from filmloom.frames import union_all
from filmloom.operators.differences import diff_documents
from filmloom.operators.documents import Collections, build_collection


def measure_drift(stored_collections: Collections, catalogue: Catalogue) -> DataFrame:
    """Return the documents that are missing, orphaned or stale compared with a full rebuild."""
    return union_all(
        diff_documents(
            stored_df, build_collection(catalogue, index_name), index_name
        ).selectExpr(
            f"'{index_name}' AS index_name",
            "id",
            "decode(action, 'create', 'missing', 'delete', 'orphaned', 'stale') AS problem",
            "if(action = 'update', array_join(fields, ','), NULL) AS differing_fields",
        )
        for index_name, stored_df in stored_collections.items()
    )
