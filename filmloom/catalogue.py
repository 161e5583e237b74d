"""Lazy access to the five source tables."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from filmloom.keys import looked_up, sifted
from filmloom.packed_keys import pack_keys
from filmloom.schemas import ENTITY_TABLES, LINK_TABLES, SOURCE_TABLE, TABLE_SCHEMAS

CATALOGUE_TABLES = (*ENTITY_TABLES, *LINK_TABLES)


def filter_with_modified_time(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``modified`` timestamp; only these become documents."""
    return df.filter("modified IS NOT NULL")


def filter_source_rows(
    df: DataFrame,
    table: str,
    index_name: str,
    ids: DataFrame,
    spare_links: bool = False,
) -> DataFrame:
    """Filter a table to the rows needed to build the documents with the given ids.

    With ``spare_links``, link tables are not shuffled, but links of other documents may remain.
    """
    source_table = SOURCE_TABLE[index_name]
    join_key = "id" if table == source_table else f"{source_table}_id"
    filter_by_ids = sifted if spare_links and table in LINK_TABLES else looked_up
    return (
        filter_by_ids(df, join_key, ids)
        if join_key in TABLE_SCHEMAS[table].names
        else df
    )


class Catalogue:
    """The film, person, genre and link tables. Links may be duplicated, orphaned or contain nulls.

    ``load_table`` returns a table by name. It is called lazily on first access, so a job reads
    only the tables it needs.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open = cache(load_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    film_work = property(lambda self: self["film_work"])
    person = property(lambda self: self["person"])
    genre = property(lambda self: self["genre"])
    person_film_work = property(lambda self: self["person_film_work"])
    genre_film_work = property(lambda self: self["genre_film_work"])

    def document_rows(self, index_name: str) -> DataFrame:
        """Return the source rows that become a collection's documents."""
        return filter_with_modified_time(self[SOURCE_TABLE[index_name]])

    def movie_keys(self) -> DataFrame:
        """Return the ``film_work_id`` of each film that becomes a document."""
        return filter_with_modified_time(self.film_work).selectExpr(
            "id AS film_work_id"
        )

    def rows_with(self, table: str, column: str, ids: DataFrame) -> DataFrame:
        """Return the rows of a table whose ``column`` value is in ``ids``."""
        return looked_up(self[table], column, ids)

    def replacing(self, **tables: DataFrame) -> "Catalogue":
        """Return a catalogue with the named tables replaced by the given DataFrames."""
        return Catalogue(
            lambda table: tables[table] if table in tables else self[table]
        )

    def narrowed(
        self, index_name: str, ids: DataFrame, spare_links: bool = False
    ) -> "Catalogue":
        """Return a catalogue of the rows needed for a collection's documents with the given ids."""
        return Catalogue(
            lambda table: filter_source_rows(
                self[table], table, index_name, ids, spare_links
            )
        )

    def packed(self) -> "Catalogue":
        """Return a catalogue with packed keys, which roughly halves a link row's shuffle size."""
        return Catalogue(lambda table: pack_keys(self[table]))

    def due_part(self, index_name: str, since: Mapping[str, int | None]) -> "Catalogue":
        """Return a catalogue with at least the rows needed for a collection's incremental load.

        ``since`` maps each table to the collection's cursor position. Files are filtered at scan
        time, so the default is the full catalogue; sources with lookups fetch only the needed rows.
        """
        return self

    def patiently[T](self, action: Callable[[], T]) -> T:
        """Run a Spark action on these tables. Sources prone to transient outages add retries."""
        return action()

    def without_repeats(self) -> "Catalogue":
        """Deduplicate the link tables. Duplicates are combined map-side, before any join."""
        return Catalogue(
            lambda name: self[name].distinct() if name in LINK_TABLES else self[name]
        )
