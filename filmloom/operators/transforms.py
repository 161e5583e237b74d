"""Transforms that a sync can apply to documents before loading them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif
from pyspark.sql.pandas.types import to_arrow_schema

from filmloom.functions.strict import (
    BAD_ID,
    OK,
    SchemaValidationError,
    validate_document,
)
from filmloom.operators.documents import assemble_documents
from filmloom.schemas import DOCUMENT_SCHEMAS, PLACEHOLDER
from filmloom.scratch import materialize
from filmloom.sinks.collections import conform_to_schema

Transform = Callable[[DataFrame], DataFrame]


def transformed(
    documents: DataFrame, transform: Transform, index_name: str
) -> DataFrame:
    """Apply a user-supplied transform to a collection's documents and validate the result.

    The result must match the schema and have unique, non-null ids. An empty id is allowed only if
    the input had one. The result is materialized first, so the transform runs once and the loaded
    data is exactly what was validated.
    """
    result = materialize(
        conform_to_schema(
            transform(assemble_documents(documents, index_name)), index_name
        )
    )
    suspect_ids = (
        result.groupBy("id").count().where("count > 1 OR coalesce(id, '') = ''")
    )
    for document_id, count in suspect_ids.take(2):
        if document_id != "" or count > 1 or documents.where("id = ''").isEmpty():
            raise SchemaValidationError(
                f"{BAD_ID}: {count} documents have the id {document_id!r}"
            )
    return result


def remove_placeholders(movies: DataFrame) -> DataFrame:
    """Null out placeholder titles and descriptions; drop people and genres with placeholder names."""
    placeholder = lit(PLACEHOLDER)
    text_columns = {
        name: nullif(name, placeholder) for name in ("title", "description")
    }
    name_columns = {
        name: F.filter(name, lambda value: ~value.eqNullSafe(placeholder))
        for name in ("director", "actors_names", "writers_names")
    }
    entry_columns = {
        name: F.filter(name, lambda entry: ~entry["name"].eqNullSafe(placeholder))
        for name in ("genre", "actors", "writers")
    }
    return movies.withColumns(text_columns | name_columns | entry_columns)


def make_batch_transform(
    batch_fn: Callable[[list[dict]], list[dict]], index_name: str
) -> Transform:
    """Create a transform from a Python function that takes and returns a list of documents.

    The function runs on the executors, one Arrow batch at a time. A returned document that does not
    match the collection's schema fails the load instead of silently losing its extra fields.
    """
    schema = DOCUMENT_SCHEMAS[index_name]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = batch_fn(batch.to_pylist())
            for document in documents:
                if (status := validate_document(document, schema)) != OK:
                    raise SchemaValidationError(
                        f"{status} in a transformed {index_name} document"
                    )
            yield pa.RecordBatch.from_pylist(documents, to_arrow_schema(schema))

    return lambda documents: documents.mapInArrow(transform_batches, schema)
