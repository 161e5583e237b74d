"""Streaming jobs that keep the document collections up to date."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from filmloom.catalogue import CATALOGUE_TABLES, Catalogue
from filmloom.frames import run_concurrently, union_all
from filmloom.loader import Loader
from filmloom.operators.changelog import (
    IS_ENTITY_CHANGE,
    IS_LINK_CHANGE,
    find_affected_documents,
)
from filmloom.operators.documents import build_collection, summarise_collections
from filmloom.schemas import COLLECTIONS, ENTITY_TABLES
from filmloom.sinks.collections import DocumentStore
from filmloom.sources.tables import read_catalogue
from filmloom.streaming.job import StreamJob
from filmloom.streaming.journal import ALL_LOOKUPS, Journal


class ChangeSync(StreamJob):
    """Applies entity changes, link changes and deletes so the collections match a full rebuild.

    The catalogue is loaded into a `Journal` once. Each batch then rebuilds the affected documents,
    reading only the partitions they need. Deletes are retained as tombstones, so an older upsert
    or insert that arrives out of order cannot restore a deleted row.
    """

    logs = ("entity_changes", "link_changes")
    changing_tables = CATALOGUE_TABLES

    def __init__(self, spark: SparkSession, root: str, catalogue: Catalogue):
        super().__init__(spark, root)
        backfill = partial(DocumentStore(spark, root).filled, catalogue)
        init_journal = partial(
            Journal, spark, f"{root}/journal", catalogue, ALL_LOOKUPS
        )
        self.store, self.journal = run_concurrently(spark, [backfill, init_journal])

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        return cls(spark, root, read_catalogue(spark, data_dir))

    def prepare(self, entity_log: DataFrame, link_log: DataFrame) -> DataFrame:
        return union_all(
            [entity_log.filter(IS_ENTITY_CHANGE), link_log.filter(IS_LINK_CHANGE)]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        stored_changes = self.journal.add(batch_df, version)
        changes = {table: stored_changes[table] for table in self.changing_tables}
        # Traverse all historical links to avoid having to merge link changes first.
        doc_ids = find_affected_documents(
            partial(self.journal.rows_with, version=version), changes
        )

        def refresh(index_name: str) -> None:
            catalogue = self.journal.catalogue_for(
                index_name, doc_ids[index_name], version
            )
            documents_df = build_collection(catalogue, index_name)
            self.store.upsert(index_name, documents_df, replacing=doc_ids[index_name])

        run_concurrently(
            self.spark, [partial(refresh, index_name) for index_name in COLLECTIONS]
        )

    def result(self) -> DataFrame:
        return summarise_collections(self.store.read_all())


class UpsertSync(ChangeSync):
    """Syncs only timestamped entity upserts, as polling does, but without missing late arrivals."""

    logs = ("entity_changes",)
    changing_tables = ENTITY_TABLES

    def prepare(self, entity_log: DataFrame) -> DataFrame:
        return entity_log.filter(
            f"{IS_ENTITY_CHANGE} AND op = 'upsert' AND modified IS NOT NULL"
        )


class QueueLoad(StreamJob):
    """Validates and upserts queued documents as they arrive, and quarantines rejected ones."""

    logs = ("load_queue",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.loader = Loader(spark, root, hashed=True)

    def prepare(self, queue_df: DataFrame) -> DataFrame:
        return queue_df

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.loader.load(batch_df)

    def result(self) -> DataFrame:
        return self.loader.documents()
