"""Storage for document collections and their inverted index."""

from collections.abc import Collection
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType

from filmloom import files
from filmloom.catalogue import Catalogue
from filmloom.frames import run_concurrently
from filmloom.functions.analysis import Analyzer
from filmloom.keys import looked_up, sifted
from filmloom.operators.changelog import ChangeSet, find_affected_documents
from filmloom.operators.documents import Collections, build_collection
from filmloom.operators.indexing import (
    FIELD_KEY,
    TERM_KEY,
    TermIndex,
    count_lengths,
    count_terms,
    postings,
)
from filmloom.operators.units import UNIT_KEY, diff_units, extract_document_units
from filmloom.schemas import COLLECTIONS, LONG, TEXT, record
from filmloom.scratch import materialize
from filmloom.session import small_splits
from filmloom.sinks.collections import DocumentStore
from filmloom.sinks.tables import CounterTable, KeyedTable

_POSTINGS_SCHEMA = record(
    **dict.fromkeys([*UNIT_KEY, "term"], TEXT), tf=LONG, dl=LONG, leads=BooleanType()
)
_TERMS_SCHEMA = record(index_name=TEXT, field=TEXT, term=TEXT, df=LONG, total_tf=LONG)
_LENGTHS_SCHEMA = record(index_name=TEXT, field=TEXT, dl=LONG, units=LONG)


class SearchStore:
    """Stores documents, postings, term statistics and field statistics in tables under ``root``.

    Postings are partitioned by collection, field and term hash, so searches can prune partitions
    that cannot contain their terms. A version is committed by writing a marker after all table
    writes finish. Readers therefore never see a partial update, and an interrupted update can
    safely be rerun.
    """

    def __init__(self, spark: SparkSession, root: str, analyzer: Analyzer):
        self.spark = spark
        self.root = root
        self.analyzer = analyzer
        self.documents = DocumentStore(spark, f"{root}/documents")
        self.postings = KeyedTable(
            spark,
            f"{root}/postings",
            _POSTINGS_SCHEMA,
            UNIT_KEY,
            partition_by=FIELD_KEY,
            hash_by="term",
            keys_span_partitions=True,
            sharded=True,
        )
        self.terms = CounterTable(spark, f"{root}/term_stats", _TERMS_SCHEMA, TERM_KEY)
        self.lengths = CounterTable(
            spark, f"{root}/field_stats", _LENGTHS_SCHEMA, [*FIELD_KEY, "dl"]
        )

    def version(self) -> int | None:
        """Return the latest committed version (0 for the initial build), or None if not built."""
        markers = files.glob_paths(self.spark, self.root, "versions/*.done")
        return max(
            (int(path.rpartition("/")[2].split(".")[0]) for path in markers),
            default=None,
        )

    def collections(self) -> Collections:
        """Read the stored rows of each indexed collection."""
        version = self._built_version()
        index_names = files.read_text(self.spark, self._marker(version)).split()
        return {name: self.documents.table(name).read(version) for name in index_names}

    def index(self, query_terms_df: DataFrame | None = None) -> TermIndex:
        """Read the index, optionally pruning postings to ``query_terms_df``.

        Pruning is approximate, so a few postings for other terms may remain.
        """
        version = self._built_version()
        partitions = (
            None
            if query_terms_df is None
            else self.postings.partitions_of(query_terms_df)
        )
        postings_df = self.postings.read(version, partitions)
        if query_terms_df is not None:
            postings_df = sifted(
                postings_df, "term", query_terms_df.selectExpr("term AS id")
            )
        return TermIndex(
            postings_df, self.terms.read(version), self.lengths.read(version)
        )

    def build(
        self, catalogue: Catalogue, collections: Collection[str] = COLLECTIONS
    ) -> None:
        """Load and index the collections, computing statistics from the stored postings."""
        if self.version() is not None:
            raise FileExistsError(f"{self.root} holds an index; update it instead.")

        def load_collection(index_name: str) -> DataFrame:
            self.documents.create(index_name)
            documents = build_collection(catalogue, index_name)
            return self.documents.upsert(index_name, documents, version=0)

        collection_dfs = run_concurrently(
            self.spark, [partial(load_collection, name) for name in collections]
        )
        units = extract_document_units(dict(zip(collections, collection_dfs)))
        # Each task sorts its postings by partition, so large input splits would spill to disk.
        with small_splits(self.spark):
            postings_df = self.postings.upsert(
                postings(units, self.analyzer), version=0
            )
        run_concurrently(self.spark, self._counter_moves(postings_df, "1", version=0))
        self._commit(0, collections)

    def built(
        self, catalogue: Catalogue, collections: Collection[str] = COLLECTIONS
    ) -> Self:
        """Build the store if needed and return it. Raise if a requested collection is missing."""
        if self.version() is None:
            self.build(catalogue, collections)
        elif missing := set(collections) - self.collections().keys():
            raise ValueError(
                f"The index at {self.root} lacks {', '.join(sorted(missing))}."
            )
        return self

    def update(self, catalogue: Catalogue, changes: ChangeSet) -> DataFrame:
        """Apply catalogue changes incrementally; return ``old_tf`` and ``new_tf`` where they differ.

        Only affected documents are rebuilt, and only units whose text changed are analysed.
        Statistics are updated from the delta, without reading the stored postings.
        """
        collections = self.collections()
        version = self._built_version() + 1
        affected_ids = find_affected_documents(
            catalogue.rows_with, changes.tables, collections
        )

        def rebuild_documents(index_name: str) -> DataFrame:
            documents = changes.rebuild(catalogue, index_name, affected_ids[index_name])
            return self.documents.upsert(
                index_name, documents, affected_ids[index_name], version
            )

        old_docs = {
            name: materialize(looked_up(df, "id", affected_ids[name]))
            for name, df in collections.items()
        }
        new_docs = dict(
            zip(
                collections,
                run_concurrently(
                    self.spark,
                    [partial(rebuild_documents, name) for name in collections],
                ),
            )
        )
        delta_df = materialize(postings(diff_units(old_docs, new_docs), self.analyzer))
        added_df = delta_df.filter("sign > 0")
        removed_df = delta_df.filter("sign < 0 AND leads")
        write_postings = partial(self.postings.upsert, added_df, removed_df, version)
        run_concurrently(
            self.spark,
            [write_postings, *self._counter_moves(delta_df, "sign", version)],
        )
        self._commit(version, collections)
        return (
            delta_df.groupBy(*UNIT_KEY, "term")
            .agg(
                expr("sum(if(sign < 0, tf, 0)) AS old_tf"),
                expr("sum(if(sign > 0, tf, 0)) AS new_tf"),
            )
            .filter("old_tf != new_tf")
        )

    def _counter_moves(
        self, postings_df: DataFrame, sign_expr: str, version: int
    ) -> list[partial]:
        return [
            partial(self.terms.add, count_terms(postings_df, sign_expr), version),
            partial(self.lengths.add, count_lengths(postings_df, sign_expr), version),
        ]

    def _marker(self, version: int) -> str:
        return f"{self.root}/versions/{version:08d}.done"

    def _commit(self, version: int, collections: Collection[str]) -> None:
        files.write_text(self.spark, self._marker(version), " ".join(collections))

    def _built_version(self) -> int:
        if (version := self.version()) is None:
            raise FileNotFoundError(f"No term index has been built at {self.root}.")
        return version
