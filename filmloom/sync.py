"""Polling-based sync: rebuild changed documents, load them, then advance the cursors.

Cursors are saved after their documents and loading is idempotent, so a run can be interrupted at
any point and the next run retries the unfinished work. New cursor positions are captured before
any document is built, so a row edited during a run stays ahead of its cursor.
"""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from filmloom.catalogue import Catalogue
from filmloom.first_load import InitialLoad
from filmloom.frames import run_concurrently
from filmloom.functions.values import MINUTE
from filmloom.operators.polling import (
    Positions,
    compute_backlog,
    build_changed_documents,
    read_positions,
)
from filmloom.operators.transforms import Transform, transformed
from filmloom.schemas import COLLECTIONS
from filmloom.scratch import scratch_scope
from filmloom.session import apply_defaults
from filmloom.sinks.collections import DocumentSink, DocumentStore
from filmloom.sinks.cursors import CursorStore, Progress

log = logging.getLogger(__name__)


def _get_next_positions(
    catalogue: Catalogue, positions: Positions, collections: Collection[str]
) -> Positions:
    """Return the next position of each cursor with pending changes in the given collections."""
    backlog_df = compute_backlog(catalogue, positions, collections).filter(
        "changed_rows > 0"
    )
    next_positions = catalogue.patiently(
        partial(read_positions, backlog_df, "new_cursor")
    )
    return {
        cursor: position
        for cursor, position in next_positions.items()
        if position is not None
    }


def _get_max_positions(*candidates: Positions) -> Positions:
    """Return the maximum position of each cursor, so cursors never move backwards."""
    pairs = [
        pair
        for positions in candidates
        for pair in positions.items()
        if pair[1] is not None
    ]
    return dict(sorted(pairs))


@dataclass(frozen=True)
class Sync:
    """Incrementally syncs a catalogue to a document sink.

    ``transforms`` are applied per collection before loading. ``rewind_minutes`` sets a lookback
    window behind the cursors, to catch rows that commit later than their ``modified`` timestamp.
    """

    sink: DocumentSink
    cursors: CursorStore
    transforms: Mapping[str, Transform] = field(default_factory=dict)
    rewind_minutes: int = 0

    def load(
        self, catalogue: Catalogue, positions: Positions, index_name: str, cycle: int
    ) -> None:
        """Upsert one collection's changed documents without updating the cursors."""
        with scratch_scope():
            documents_df = build_changed_documents(catalogue, positions, index_name)
            if transform := self.transforms.get(index_name):
                documents_df = transformed(documents_df, transform, index_name)
            self.sink.create(index_name)
            self.sink.upsert(index_name, documents_df.withColumn("_cycle", lit(cycle)))

    def backfill(self, catalogue: Catalogue) -> None:
        """Load every document, ignoring saved positions, then save all five cursors."""
        cycle = self.cursors.load().cycle + 1
        next_positions = _get_next_positions(catalogue, {}, COLLECTIONS)
        tasks = [
            partial(self.load, catalogue, {}, index_name, cycle)
            for index_name in COLLECTIONS
        ]
        run_concurrently(self.cursors.table.spark, tasks)
        self.cursors.save(Progress(next_positions, cycle))

    def run_cycle(
        self,
        catalogue: Catalogue,
        collections: Collection[str] = COLLECTIONS,
        cycle: int | None = None,
    ) -> int:
        """Sync the collections sequentially from the saved cursors and return the cycle number.

        A collection with no changes is created if it does not exist, but is not written to.
        """
        positions, last_cycle = self.cursors.load()
        cycle = cycle or last_cycle + 1
        lookback = self.rewind_minutes * MINUTE
        start_positions = {
            c: pos - lookback for c, pos in positions.items() if pos is not None
        }
        next_positions = _get_next_positions(catalogue, start_positions, collections)
        for index_name in collections:
            updates = {
                c: pos
                for c, pos in next_positions.items()
                if c.index_name == index_name
            }
            changed_tables = (
                ", ".join(cursor.source_table for cursor in updates) or "nothing"
            )
            log.info("cycle %d, %s: %s changed", cycle, index_name, changed_tables)
            if not updates:
                self.sink.create(index_name)
                continue
            self.load(catalogue, start_positions, index_name, cycle)
            positions = _get_max_positions(positions, updates)
            self.cursors.save(Progress(positions, cycle))
        return cycle


def run_service(
    spark: SparkSession,
    get_catalogue: Callable[[], Catalogue],
    target: str | DocumentSink,
    state: str,
    batch_size: int | None = None,
    pause_seconds: float = 0,
    cycles: int | None = None,
    transforms: Mapping[str, Transform] | None = None,
    rewind_minutes: int = 0,
    first_load_parts: int = 1,
) -> None:
    """Sync movies, people and genres in a polling loop, indefinitely unless ``cycles`` is set.

    ``get_catalogue`` is called at the start of each cycle to read the current catalogue.
    ``target`` is a sink, or a folder written with ``batch_size`` documents per file. If
    ``first_load_parts`` exceeds 1, the initial load runs in chunks, saving progress after each.
    """
    apply_defaults(spark)
    sink = (
        DocumentStore(spark, target, batch_size) if isinstance(target, str) else target
    )
    sync = Sync(sink, CursorStore(spark, state), transforms or {}, rewind_minutes)
    if first_load_parts > 1:
        InitialLoad(sink, sync.cursors, first_load_parts, sync.transforms).run(
            get_catalogue()
        )
    first_cycle = sync.cursors.load().cycle + 1
    for cycle in islice(count(first_cycle), cycles):
        if cycle > first_cycle:
            time.sleep(pause_seconds)
        sync.run_cycle(get_catalogue(), cycle=cycle)
