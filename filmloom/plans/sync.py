"""Jobs that incrementally sync the collections by polling ``modified`` timestamps."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from filmloom.catalogue import Catalogue
from filmloom.first_load import InitialLoad
from filmloom.operators import polling
from filmloom.operators.documents import (
    summarise_collections,
    rebuild,
    assemble_documents,
)
from filmloom.operators.ordering import paginate
from filmloom.plans import job
from filmloom.scratch import materialize, scratch_folder
from filmloom.sinks.bulk_files import write_batches
from filmloom.sinks.catalogue_files import union_tables, write_catalogue
from filmloom.sinks.collections import DocumentStore
from filmloom.sinks.cursors import CursorStore, Progress
from filmloom.sinks.search_server import Connection, Outbox, SearchServer
from filmloom.sources.jdbc import Database
from filmloom.sources.tables import read_catalogue, read_change_set, read_table
from filmloom.sync import Sync, run_service


def _read_initial_positions(spark: SparkSession, data_dir: str) -> polling.Positions:
    return polling.read_positions(read_table(spark, data_dir, "sync_state"))


def _open_cursor_store(spark: SparkSession, data_dir: str, target: str) -> CursorStore:
    """Open the target's cursor store, falling back to ``sync_state`` if it has no cursors."""
    return CursorStore(
        spark, f"{target}/cursors", read_table(spark, data_dir, "sync_state")
    )


def _sync_collection(
    spark: SparkSession, data_dir: str, target: str | None, index_name: str
) -> DataFrame:
    target = target or scratch_folder(spark, "sync")
    store = DocumentStore(spark, target)
    sync = Sync(store, _open_cursor_store(spark, data_dir, target))
    cycle = sync.run_cycle(read_catalogue(spark, data_dir), [index_name])
    return assemble_documents(
        store.read(index_name).filter(f"_cycle = {cycle}"), index_name
    )


@job
def sync_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the full catalogue, save the cursors and summarise the stored documents."""
    target = target or scratch_folder(spark, "backfill")
    store = DocumentStore(spark, target)
    Sync(store, CursorStore(spark, f"{target}/cursors")).backfill(
        read_catalogue(spark, data_dir)
    )
    return summarise_collections(store.read_all())


@job
def sync_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert and return the movies that changed, directly or through a person or genre."""
    return _sync_collection(spark, data_dir, target, "movies")


@job
def sync_people(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert and return the documents for changed ``person`` rows."""
    return _sync_collection(spark, data_dir, target, "person")


@job
def sync_genres(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert and return the documents for changed ``genre`` rows."""
    return _sync_collection(spark, data_dir, target, "genre")


@job
def sync_cycle(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    state: str | None = None,
    batch_size: int | None = None,
    pause_seconds: float = 0,
) -> DataFrame:
    """Run two sync cycles, before and after the logged edits, and summarise the stored documents.

    ``last_cycle`` is the cycle that last rebuilt each document. Polling does not detect deletes,
    link edits or backdated rows, so the affected documents are unchanged after the first cycle.
    """

    def iter_snapshots() -> Iterator[Catalogue]:
        initial_catalogue = read_catalogue(spark, data_dir)
        yield initial_catalogue
        yield read_change_set(spark, data_dir).applied_to(initial_catalogue)

    target = target or scratch_folder(spark, "service")
    snapshots = iter_snapshots()
    state = state or f"{target}/cursors"
    run_service(
        spark,
        lambda: next(snapshots),
        target,
        state,
        batch_size,
        pause_seconds,
        cycles=2,
    )
    summary = summarise_collections(DocumentStore(spark, target).read_all(), "_cycle")
    return summary.withColumnRenamed("_cycle", "last_cycle")


@job
def sync_resume(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate a failure between loading the movies and saving their cursors, then restart."""
    target = target or scratch_folder(spark, "resume")
    store = DocumentStore(spark, target)
    cursors = _open_cursor_store(spark, data_dir, target)
    checkpoint = cursors.load()
    cursors.save(checkpoint)
    interrupted_sync = Sync(store, cursors)
    interrupted_sync.load(
        read_catalogue(spark, data_dir),
        checkpoint.positions,
        "movies",
        checkpoint.cycle + 1,
    )

    restarted_sync = Sync(
        DocumentStore(spark, target), CursorStore(spark, cursors.table.path)
    )
    restarted_sync.run_cycle(read_catalogue(spark, data_dir))
    return summarise_collections(store.read_all())


@job
def load_in_parts(
    spark: SparkSession, data_dir: str, target: str | None = None, parts: int = 4
) -> DataFrame:
    """Run a chunked initial load, stopping after half of the movie chunks and then resuming.

    Each chunk of a collection covers a range of ``modified`` timestamps. The returned audit log
    records each chunk's document and nested entry counts, the cursor saved after it, and the run
    that loaded it.
    """
    target = target or scratch_folder(spark, "parts")
    for stop_after in (("movies", parts // 2), None):
        initial_load = InitialLoad(
            DocumentStore(spark, target), CursorStore(spark, f"{target}/cursors"), parts
        )
        initial_load.run(read_catalogue(spark, data_dir), stop_after)
    return initial_load.record.read()


@job
def extract_sync_input(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: Database | str | None = None,
) -> DataFrame:
    """Stage the next cycle's source rows as five tables and count the occurrences of each row.

    Rows are read from ``database`` (a JDBC URL or a `Database`) if set, or else from ``data_dir``.
    The cursors in ``data_dir`` are not advanced. A sync starting from them produces the same
    result on the extract as on the full source.
    """
    database = Database(database) if isinstance(database, str) else database
    source = (
        database.read_catalogue(spark) if database else read_catalogue(spark, data_dir)
    )
    extract = polling.sync_input(source, _read_initial_positions(spark, data_dir))
    staged_rows = union_tables(
        write_catalogue(extract, target or scratch_folder(spark, "extract"))
    )
    return (
        staged_rows.groupBy(staged_rows.columns)
        .count()
        .withColumnRenamed("count", "copies")
    )


@job
def publish_to_search_server(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    server: Connection | str | None = None,
) -> DataFrame:
    """Send the changed documents to a search server, and return a receipt for each.

    ``server`` is a URL or a `Connection`. If it is omitted, requests are written to an outbox
    under ``target`` instead of being sent, and the receipts are marked ``spooled``.
    """
    target = target or scratch_folder(spark, "publish")
    connection = Connection(server) if isinstance(server, str) else server
    sink = (
        SearchServer(spark, connection, target) if connection else Outbox(spark, target)
    )
    sync = Sync(sink, _open_cursor_store(spark, data_dir, target))
    sync.run_cycle(read_catalogue(spark, data_dir))
    return sink.receipts.read()


@job
def scan_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that the next sync will process for each of the five cursors."""
    return polling.get_changed_keys(
        read_catalogue(spark, data_dir), _read_initial_positions(spark, data_dir)
    )


@job
def sync_cursors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each cursor's backlog and next position, saving the positions to a new state table."""
    catalogue = read_catalogue(spark, data_dir)
    backlog = materialize(
        polling.compute_backlog(catalogue, _read_initial_positions(spark, data_dir))
    )
    cursors = CursorStore(spark, target or scratch_folder(spark, "cursors"))
    cursors.save(Progress(polling.read_positions(backlog, "new_cursor")))
    return backlog


@job
def union_changed_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the next sync will rebuild, with the change types affecting each."""
    return polling.get_changed_films(
        read_catalogue(spark, data_dir), _read_initial_positions(spark, data_dir)
    )


@job
def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previously synced films that must be rebuilt for each changed person or genre."""
    return polling.compute_fanout(
        read_catalogue(spark, data_dir), _read_initial_positions(spark, data_dir)
    )


@job
def page_changes(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Paginate changed people and genres, oldest first, without losing ties at page boundaries."""
    catalogue = read_catalogue(spark, data_dir)
    positions = _read_initial_positions(spark, data_dir)
    changed_keys = polling.get_changed_keys(
        catalogue, positions, polling.RELATED_ENTITY_CURSORS
    )
    return paginate(
        changed_keys.drop("index_name"), "source_table", ["modified", "id"], page_size
    )


@job
def batch_changes(
    spark: SparkSession, data_dir: str, target: str | None = None, batch_size: int = 500
) -> DataFrame:
    """Export changed movies, oldest first, as size-limited batch files and return the manifest."""
    catalogue = read_catalogue(spark, data_dir)
    target = target or scratch_folder(spark, "batches")
    changed_films = polling.get_changed_films(
        catalogue, _read_initial_positions(spark, data_dir)
    )
    changed_films = materialize(changed_films.select("id", "modified"))
    movies = rebuild(catalogue, "movies", changed_films)
    return write_batches(movies, changed_films, "movies", target, batch_size)
