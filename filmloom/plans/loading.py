"""Jobs that load documents queued by other producers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from filmloom.loader import (
    REJECTS_SCHEMA,
    Loader,
    validate_messages,
    get_rejected_messages,
    with_superseded,
)
from filmloom.operators.normalising import documents_to_catalogue
from filmloom.plans import job
from filmloom.schemas import DOCUMENT_SCHEMAS
from filmloom.scratch import materialize, scratch_folder
from filmloom.sinks.catalogue_files import union_tables, write_catalogue
from filmloom.sinks.tables import KeyedTable
from filmloom.sources.tables import read_catalogue, read_table


@job
def sink_strict_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued message against its collection's strict schema."""
    messages = validate_messages(read_table(spark, data_dir, "load_queue"))
    return messages.drop("doc", "document").distinct()


@job
def sink_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store rejected messages and their errors, flagging those superseded by a later valid one."""
    messages = materialize(validate_messages(read_table(spark, data_dir, "load_queue")))
    schema = StructType([*REJECTS_SCHEMA, StructField("superseded", BooleanType())])
    rejects_table = KeyedTable(
        spark, target or scratch_folder(spark, "rejects"), schema, ["seq_no"]
    )
    rejects_table.upsert(with_superseded(get_rejected_messages(messages), messages))
    return rejects_table.read()


@job
def bulk_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert valid queued documents, quarantine the rest and return the stored documents."""
    loader = Loader(spark, target or scratch_folder(spark, "load"))
    loader.load(read_table(spark, data_dir, "load_queue"))
    return loader.documents()


@job
def sink_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert queued movies into the catalogue's movies; label each inserted, replaced or kept."""
    loader = Loader(spark, target or scratch_folder(spark, "upsert"))
    store = loader.store.filled(read_catalogue(spark, data_dir), ["movies"])
    existing_ids = store.read("movies").selectExpr("id", "true AS existed")
    queue = read_table(spark, data_dir, "load_queue")
    loader.load(queue.filter("index_name = 'movies'"), ["movies"])
    movies = store.read("movies")
    fields = DOCUMENT_SCHEMAS["movies"].names
    unchanged = movies.filter("_seq_no IS NULL").selectExpr(
        *fields, "'kept' AS outcome"
    )
    upserted = movies.filter("_seq_no IS NOT NULL").join(existing_ids, "id", "left")
    return unchanged.union(
        upserted.selectExpr(*fields, "if(existed, 'replaced', 'inserted') AS outcome")
    )


@job
def import_queued_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalise valid queued documents into the five catalogue tables and return their rows.

    Each row's ``modified`` timestamp is the ``queued_at`` of its source message. The documents
    and rejected messages are stored in the ``loaded`` subdirectory.
    """
    target = target or scratch_folder(spark, "import")
    queue = read_table(spark, data_dir, "load_queue")
    loader = Loader(spark, f"{target}/loaded")
    loader.load(queue)
    timestamps = materialize(
        queue.selectExpr("seq_no AS _seq_no", "queued_at AS modified").distinct()
    )
    documents = {
        name: df.join(timestamps, "_seq_no")
        for name, df in loader.store.read_all().items()
    }
    return union_tables(write_catalogue(documents_to_catalogue(documents), target))
