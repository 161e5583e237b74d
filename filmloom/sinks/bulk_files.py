"""Export documents as JSON files for downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    replace,
    struct,
    to_json,
    when,
)

from filmloom.operators.ordering import paginate
from filmloom.schemas import DOCUMENT_SCHEMAS, DOUBLE
from filmloom.scratch import write_table

# Valid inside JSON strings, but some readers treat them as line terminators.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def document_source(index_name: str) -> Column:
    """Build a struct of a document's schema fields. NaN and infinity become null for valid JSON."""
    return struct(
        *(
            (
                when(F.abs(field.name) < float("inf"), col(field.name)).alias(
                    field.name
                )
                if field.dataType == DOUBLE
                else field.name
            )
            for field in DOCUMENT_SCHEMAS[index_name]
        )
    )


def json_line(struct_col: Column) -> Column:
    """Serialize a struct to a single line of JSON, including null fields."""
    line = to_json(struct_col, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        line = replace(line, lit(character), lit(f"\\u{ord(character):04x}"))
    return line


def write_bulk_actions(documents: DataFrame, index_name: str, output_dir: str) -> None:
    """Write one ``{_index, _id, _source}`` line per document to a new directory."""
    action = struct(
        lit(index_name).alias("_index"),
        col("id").alias("_id"),
        document_source(index_name).alias("_source"),
    )
    documents.select(json_line(action)).write.text(output_dir)


def write_batches(
    documents: DataFrame,
    timestamps_df: DataFrame,
    index_name: str,
    output_dir: str,
    batch_size: int,
) -> DataFrame:
    """Write documents oldest first, one file per batch, then write and return a manifest.

    ``timestamps_df`` holds each document's ``id`` and ``modified``. Only these columns are sorted
    globally; the full documents are shuffled once, to the task that writes their batch.
    """
    batch_assignments_df = paginate(
        timestamps_df.select(lit(index_name).alias("index_name"), "id", "modified"),
        "index_name",
        ["modified", "id"],
        batch_size,
    ).withColumnRenamed("page_no", "batch_no")
    (
        documents.join(batch_assignments_df, "id")
        .select(
            "batch_no", "page_row", json_line(document_source(index_name)).alias("line")
        )
        .repartition("batch_no")
        .sortWithinPartitions("batch_no", "page_row")
        .drop("page_row")
        .write.partitionBy("batch_no")
        .option("maxRecordsPerFile", batch_size)
        .text(f"{output_dir}/batches")
    )
    manifest_df = batch_assignments_df.groupBy("batch_no").agg(
        count("*").alias("documents"),
        F.min("modified").alias("first_modified"),
        min_by("id", "page_row").alias("first_id"),
        F.max("modified").alias("last_modified"),
        max_by("id", "page_row").alias("last_id"),
    )
    return write_table(manifest_df, f"{output_dir}/manifest")
