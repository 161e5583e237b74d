"""Load queued JSON documents into the collections and quarantine invalid messages."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filmloom.frames import run_concurrently, union_all
from filmloom.functions.strict import OK, SchemaValidationError, validate_json
from filmloom.operators.ordering import latest_per_key
from filmloom.schemas import COLLECTIONS, DOCUMENT_SCHEMAS, LONG, TEXT, record
from filmloom.scratch import materialize, scratch_scope
from filmloom.sinks.collections import DocumentStore
from filmloom.sinks.tables import KeyedTable

REJECTS_SCHEMA = record(
    seq_no=LONG, index_name=TEXT, doc_id=TEXT, verdict=TEXT, doc=TEXT
)


def validate_messages(queue: DataFrame) -> DataFrame:
    """Strictly validate each message, adding its document id, verdict and, if valid, its document.

    Duplicate deliveries are kept because deduplicating here would shuffle every payload.
    """
    validated = queue.withColumn("checked", validate_json("index_name", "doc"))
    return validated.select("seq_no", "index_name", "checked.*", "doc")


def get_latest_accepted_documents(messages: DataFrame, index_name: str) -> DataFrame:
    """Return the latest accepted version of each document in a collection."""
    accepted = messages.filter(f"verdict = '{OK}' AND index_name = '{index_name}'")
    fields = [f"document.{name}" for name in DOCUMENT_SCHEMAS[index_name].names]
    return latest_per_key(
        accepted.selectExpr(*fields, "seq_no AS _seq_no"), ["id"], "_seq_no"
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct messages that failed validation."""
    return messages.filter(f"verdict != '{OK}'").select(REJECTS_SCHEMA.names).distinct()


def with_superseded(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Flag a reject as ``superseded`` if a later message for the same document was accepted."""
    document_key = ["index_name", "doc_id"]
    accepted = messages.filter(f"verdict = '{OK}'").groupBy(document_key)
    last_accepted = materialize(accepted.agg(expr("max(seq_no) AS accepted_no")))
    return rejects.join(last_accepted, document_key, "left").selectExpr(
        *rejects.columns, "(accepted_no > seq_no) IS TRUE AS superseded"
    )


class Loader:
    """Loads messages into the collections under ``root``, writing invalid ones to a rejects table.

    Each document stores its message's sequence number, so late delivery, redelivery and batching
    do not affect the result. With ``fail_fast``, an invalid message aborts the load before any
    write. Enable ``hashed`` when loading many small batches, so that each reads few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fail_fast: bool = False,
        hashed: bool = False,
    ):
        self.store = DocumentStore(spark, root, hashed=hashed)
        self._tables = {
            index_name: self.store.table(index_name) for index_name in COLLECTIONS
        }
        self.rejects = KeyedTable(spark, f"{root}/rejects", REJECTS_SCHEMA, ["seq_no"])
        self.fail_fast = fail_fast

    def load(
        self, queue: DataFrame, collections: Collection[str] = COLLECTIONS
    ) -> None:
        """Validate the messages once, then upsert the collections and rejects concurrently."""
        with scratch_scope():
            messages = materialize(validate_messages(queue))
            rejects = get_rejected_messages(messages)
            if self.fail_fast and (
                reject := rejects.select("seq_no", "verdict").first()
            ):
                raise SchemaValidationError(
                    f"Message {reject.seq_no}: {reject.verdict}"
                )
            upserts = [
                partial(self._upsert, messages, index_name)
                for index_name in collections
            ]
            run_concurrently(
                self.store.spark, [partial(self.rejects.upsert, rejects), *upserts]
            )

    def _upsert(self, messages: DataFrame, index_name: str) -> None:
        table = self._tables[index_name].create()
        table.upsert_newer(
            get_latest_accepted_documents(messages, index_name), "_seq_no"
        )

    def documents(self) -> DataFrame:
        """Return the union of all collections, with the ``seq_no`` of each document's message."""
        return union_all(
            self.store.read(index_name).selectExpr(
                f"'{index_name}' AS index_name",
                "id",
                "_seq_no AS seq_no",
                *schema.names[1:],
            )
            for index_name, schema in DOCUMENT_SCHEMAS.items()
        )
