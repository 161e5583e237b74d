"""The three document collections, stored as strictly typed tables keyed by id."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from filmloom.catalogue import Catalogue
from filmloom.frames import run_concurrently
from filmloom.functions.strict import SchemaValidationError, find_type_mismatches
from filmloom.operators.documents import (
    Collections,
    build_collection,
    assemble_documents,
)
from filmloom.schemas import COLLECTIONS, DOCUMENT_SCHEMAS, LONG, record
from filmloom.sinks.tables import KeyedTable

# Metadata stored alongside each document: the sync cycle or queue message that wrote it, and
# the segment number for documents split across multiple rows.
METADATA_SCHEMA = record(_cycle=IntegerType(), _seq_no=LONG, _segment=IntegerType())


def stored_schema(index_name: str) -> StructType:
    """Return a collection's document schema with the metadata columns appended."""
    return StructType([*DOCUMENT_SCHEMAS[index_name], *METADATA_SCHEMA])


def conform_to_schema(documents: DataFrame, index_name: str) -> DataFrame:
    """Reject unknown fields, type mismatches or a missing id; fill other fields with nulls if absent."""
    schema = stored_schema(index_name)
    errors = find_type_mismatches(documents.schema, schema, index_name)
    if "id" not in documents.columns:
        errors.append(f"missing {index_name}.id")
    if errors:
        raise SchemaValidationError("; ".join(errors))
    return documents.to(schema)


class DocumentSink(Protocol):
    """Destination for synced documents. Writes must be idempotent."""

    def create(self, index_name: str) -> None:
        """Create a collection if it does not exist."""

    def upsert(self, index_name: str, documents: DataFrame) -> object:
        """Upsert documents by id, fully replacing existing ones."""


@dataclass(frozen=True)
class DocumentStore:
    """Stores collections under ``root``, with at most ``batch_size`` documents per file.

    Set ``hashed`` to hash-partition by id, for writers that look up a few documents at a time.
    """

    spark: SparkSession
    root: str
    batch_size: int | None = None
    hashed: bool = False

    def table(self, index_name: str) -> KeyedTable:
        """Return a collection's underlying table."""
        path = f"{self.root}/{index_name}"
        schema = stored_schema(index_name)
        layout = {
            "rows_per_file": self.batch_size,
            "hash_by": "id" if self.hashed else None,
        }
        return KeyedTable(self.spark, path, schema, ["id"], wide=True, **layout)

    def create(self, index_name: str) -> None:
        """Create a collection if it does not exist."""
        self.table(index_name).create()

    def upsert(
        self,
        index_name: str,
        documents: DataFrame,
        replacing: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert full documents by id and return only the rows written.

        Ids must be unique. Ids in ``replacing`` with no matching input document are deleted.
        """
        return self.table(index_name).upsert(
            conform_to_schema(documents, index_name), replacing, version
        )

    def filled(
        self, catalogue: Catalogue, collections: Collection[str] = COLLECTIONS
    ) -> Self:
        """Run a full load of each collection that has never been written, and return this store."""

        def load_if_uninitialized(index_name: str) -> None:
            if self.table(index_name).create().version() is None:
                self.upsert(index_name, build_collection(catalogue, index_name))

        run_concurrently(
            self.spark,
            [partial(load_if_uninitialized, index_name) for index_name in collections],
        )
        return self

    def read(self, index_name: str) -> DataFrame:
        """Read a collection's stored rows, including metadata columns."""
        return self.table(index_name).read()

    def read_all(self) -> Collections:
        """Read the stored rows of all three collections."""
        return {index_name: self.read(index_name) for index_name in COLLECTIONS}

    def documents(self, index_name: str) -> DataFrame:
        """Read a collection as one row per document, without metadata columns."""
        return assemble_documents(self.read(index_name), index_name)
