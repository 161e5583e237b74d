"""Apply change logs to the catalogue in commit order, regardless of arrival order or duplicates."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from filmloom.catalogue import Catalogue, filter_source_rows
from filmloom.frames import quoted, run_concurrently, union_all
from filmloom.keys import anti_join
from filmloom.operators.documents import build_collection
from filmloom.operators.ordering import latest_per_key
from filmloom.schemas import COLLECTIONS, ENTITY_TABLES, LINK_TABLES, SOURCE_TABLE
from filmloom.scratch import materialize

IS_ENTITY_CHANGE = (
    f"table_name IN ({quoted(ENTITY_TABLES)}) AND op IN ('upsert', 'delete')"
)
IS_LINK_CHANGE = f"table_name IN ({quoted(LINK_TABLES)}) AND op IN ('insert', 'delete')"
NOT_DELETED = "op IS DISTINCT FROM 'delete'"


def split_by_table(log: DataFrame, tables: Collection[str]) -> dict[str, DataFrame]:
    """Split a change log into one DataFrame per table."""
    return {table: log.filter(f"table_name = '{table}'") for table in tables}


def net_entity_changes(log: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each film, person and genre."""
    return latest_per_key(
        log.filter(IS_ENTITY_CHANGE), ["id", "table_name"], "change_id"
    )


def net_link_changes(log: DataFrame) -> DataFrame:
    """Return the inserts, deduplicated by change, and the latest delete for each link.

    Columns that do not belong to the change's table are set to null.
    """
    changes = log.filter(IS_LINK_CHANGE).selectExpr(
        "change_id",
        "table_name",
        "op",
        "film_work_id",
        "if(table_name = 'person_film_work', person_id, NULL) AS person_id",
        "if(table_name = 'genre_film_work', genre_id, NULL) AS genre_id",
        "if(table_name = 'person_film_work', role, NULL) AS role",
        "if(op = 'insert', change_id, NULL) AS insert_id",
    )
    latest = changes.groupBy(changes.columns[1:]).agg(
        expr("max(change_id) AS change_id")
    )
    return latest.drop("insert_id")


def merge_entities(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply net upserts and deletes to an entity table."""
    upserted = changes.filter("op = 'upsert'").selectExpr(*rows.columns)
    return anti_join(rows, changes, ["id"], "own.id IS NOT NULL").union(upserted)


def merge_links(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply net changes to a link table, keeping existing and new rows with no later delete."""
    link_key = rows.columns
    inserted = changes.filter("op = 'insert'").selectExpr(*link_key, "change_id")
    combined = rows.selectExpr("*", "NULL AS change_id").union(inserted)
    deleted_later = "own.change_id IS NULL OR own.change_id < other.change_id"
    return anti_join(
        combined, changes.filter("op = 'delete'"), link_key, deleted_later
    ).drop("change_id")


@dataclass(frozen=True)
class ChangeSet:
    """Net changes from a range of the change logs, keyed by table name."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def from_logs(
        cls, entity_log: DataFrame, link_log: DataFrame | None = None
    ) -> "ChangeSet":
        """Compact the logs and materialize the result, which every table and collection reads."""
        compactions = [
            lambda: split_by_table(
                materialize(net_entity_changes(entity_log)), ENTITY_TABLES
            )
        ]
        if link_log is not None:
            compactions += [
                lambda: split_by_table(
                    materialize(net_link_changes(link_log)), LINK_TABLES
                )
            ]
        return cls(ChainMap(*run_concurrently(entity_log.sparkSession, compactions)))

    def applied_to(self, catalogue: Catalogue) -> Catalogue:
        """Return the catalogue with the changes applied."""

        def merge_table(table: str) -> DataFrame:
            if table not in self.tables:
                return catalogue[table]
            merge = merge_links if table in LINK_TABLES else merge_entities
            return merge(catalogue[table], self.tables[table])

        return Catalogue(merge_table)

    def rebuild(
        self, catalogue: Catalogue, index_name: str, ids: DataFrame
    ) -> DataFrame:
        """Rebuild the given documents with the changes applied, merging only their source rows."""
        relevant_changes = {
            table: filter_source_rows(rows, table, index_name, ids, spare_links=True)
            for table, rows in self.tables.items()
        }
        merged = ChangeSet(relevant_changes).applied_to(
            catalogue.narrowed(index_name, ids, spare_links=True)
        )
        return build_collection(merged, index_name)


def find_affected_documents(
    lookup_links: Callable[[str, str, DataFrame], DataFrame],
    changes: Mapping[str, DataFrame],
    collections: Collection[str] = COLLECTIONS,
) -> dict[str, DataFrame]:
    """Return, per collection, the ids of the documents that the per-table changes may affect.

    ``lookup_links`` behaves like `Catalogue.rows_with`. It may read the links from before or after
    the changes, since any link that differs between the two has its own change record.
    """

    def get_affected_ids(index_name: str) -> DataFrame:
        source = SOURCE_TABLE[index_name]
        ids = [changes[source].select("id")]
        for link_table, entity_table in LINK_TABLES.items():
            if link_table in changes and (
                index_name == "movies" or index_name == entity_table == "person"
            ):
                ids.append(changes[link_table].select(f"{source}_id"))
            if index_name == "movies":
                affected_links = lookup_links(
                    link_table, f"{entity_table}_id", changes[entity_table]
                )
                ids.append(affected_links.select("film_work_id"))
        return union_all(rows.toDF("id") for rows in ids).withColumn(
            "reach", lit(index_name)
        )

    ids = materialize(
        union_all(map(get_affected_ids, collections))
        .filter("id IS NOT NULL")
        .distinct()
    )
    return {name: ids.filter(f"reach = '{name}'").drop("reach") for name in collections}


def get_state_transitions(
    history: DataFrame, batch: DataFrame, key_cols: list[str], state_sql: str
) -> DataFrame:
    """Evaluate ``state_sql`` for each key ``before`` and ``after`` a batch of changes.

    ``history`` holds the base table rows and the changes that arrived before the batch. The change
    with the highest ``change_id`` determines the state, falling back to the base row. The
    expression sees a null ``op`` for base rows. A key without a row has a null state.
    """
    versions = union_all([history, batch.withColumn("arriving", lit(True))])
    # max_by ignores null ordering values. Wrapped in a struct, a null sorts lowest instead.
    latest_state_sql = f"max_by({state_sql}, struct(change_id))"
    return versions.groupBy(key_cols).agg(
        expr(f"{latest_state_sql} FILTER (WHERE arriving IS NULL) AS before"),
        expr(f"{latest_state_sql} AS after"),
    )
