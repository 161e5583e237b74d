"""Catalogue snapshot and change history, partitioned so each batch reads only what it needs."""

from collections.abc import Mapping, Sequence
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from filmloom.catalogue import Catalogue
from filmloom.frames import union_all
from filmloom.keys import looked_up, sifted
from filmloom.operators.changelog import NOT_DELETED, merge_links, net_link_changes
from filmloom.operators.ordering import latest_per_key
from filmloom.schemas import LINK_TABLES, SOURCE_TABLE, TABLE_SCHEMAS, TEXT, record
from filmloom.scratch import materialize
from filmloom.sinks.tables import AppendTable

# Maps each table name to its lookup key columns.
Lookups = Mapping[str, Sequence[str]]

ALL_LOOKUPS = {
    "film_work": ["id"],
    "person": ["id"],
    "genre": ["id"],
    "person_film_work": ["film_work_id", "person_id"],
    "genre_film_work": ["film_work_id", "genre_id"],
}

_LOG_COLUMN_TYPES = {
    column.name: column.dataType
    for log in ("entity_changes", "link_changes")
    for column in TABLE_SCHEMAS[log]
    if column.name != "committed_at"
}


class Journal:
    """Stores a snapshot of catalogue tables as version 0, followed by each batch of changes.

    Rows have the columns of both logs; snapshot rows have a null ``op`` and ``change_id``. Each row
    is stored once per lookup column, partitioned by that key. Late-arriving changes must be ordered
    against those already received, so the full history is retained, including deletes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Catalogue | Mapping[str, DataFrame],
        lookups: Lookups,
    ):
        self._lookups = lookups
        schema = record(lookup=TEXT, key=TEXT, **_LOG_COLUMN_TYPES)
        self._table = AppendTable(
            spark, path, schema, partition_by=["lookup"], hash_by="key"
        )
        self._partitions_of = lru_cache(len(ALL_LOOKUPS))(
            lambda ids: self._table.partitions_of(ids.selectExpr("id AS key"))
        )
        if self._table.version() is None:
            snapshots = [
                tables[name].withColumn("table_name", lit(name)) for name in lookups
            ]
            self.add(union_all(snapshots), version=0)

    def add(self, changes_df: DataFrame, version: int) -> dict[str, DataFrame]:
        """Append a batch and return it by table, excluding rows whose first lookup key is null."""
        lookup_exprs = [
            f"('{table}.{column}' AS lookup, if(table_name = '{table}', {column}, NULL) AS key)"
            for table, columns in self._lookups.items()
            for column in columns
        ]
        keyed_df = changes_df.to(record(**_LOG_COLUMN_TYPES)).selectExpr(
            "*", f"inline(array({', '.join(lookup_exprs)}))"
        )
        stored_df = self._table.append(keyed_df.filter("key IS NOT NULL"), version)
        return {
            table: stored_df.filter(f"lookup = '{table}.{columns[0]}'")
            for table, columns in self._lookups.items()
        }

    def rows_with(
        self, table: str, column: str, ids: DataFrame, version: int
    ) -> DataFrame:
        """Return snapshot and change rows up to ``version`` whose ``column`` is in ``ids``."""
        return looked_up(self._near(table, column, ids, version), column, ids)

    def catalogue_for(self, index_name: str, ids: DataFrame, version: int) -> Catalogue:
        """Return the catalogue subset needed to build the given documents, as of ``version``."""
        source_table = SOURCE_TABLE[index_name]

        @cache
        def read_history(table: str) -> DataFrame:
            if table == source_table:
                return self.rows_with(table, "id", ids, version)
            if table in LINK_TABLES:
                join_key = f"{source_table}_id"
                return sifted(self._near(table, join_key, ids, version), join_key, ids)
            linked_ids = read_history(f"{table}_film_work").selectExpr(
                f"{table}_id AS id"
            )
            return self._near(table, "id", linked_ids, version)

        def build_snapshot(table: str) -> DataFrame:
            history_df = read_history(table)
            columns = TABLE_SCHEMAS[table].names
            if table in LINK_TABLES:
                changes_df = materialize(net_link_changes(history_df))
                return merge_links(
                    history_df.filter("op IS NULL").select(columns), changes_df
                )
            return (
                latest_per_key(history_df, ["id"], "change_id")
                .filter(NOT_DELETED)
                .select(columns)
            )

        return Catalogue(build_snapshot)

    def _near(self, table: str, column: str, ids: DataFrame, version: int) -> DataFrame:
        lookup_filter = col("lookup") == f"{table}.{column}"
        return self._table.read(version, lookup_filter & self._partitions_of(ids))
