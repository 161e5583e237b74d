"""Resumable initial load, split into parts by ``modified`` so a failure loses at most one part.

After each part, the collection's cursor is checkpointed at the part's maximum timestamp. Both a
restart and a regular sync cycle therefore resume from the first unfinished part.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType

from filmloom.catalogue import Catalogue
from filmloom.operators import polling
from filmloom.operators.documents import rebuild
from filmloom.operators.ordering import number_rows
from filmloom.operators.transforms import Transform, transformed
from filmloom.schemas import (
    COLLECTIONS,
    ENTRY_LISTS,
    TIMESTAMP,
    LONG,
    SOURCE_TABLE,
    TEXT,
    record,
)
from filmloom.scratch import materialize, materialize_with_count, scratch_scope
from filmloom.sinks.collections import DocumentSink, DocumentStore, conform_to_schema
from filmloom.sinks.cursors import CursorStore, Progress
from filmloom.sinks.tables import KeyedTable

_PARTS_SCHEMA = record(
    index_name=TEXT,
    part_no=IntegerType(),
    documents=LONG,
    nested_entries=LONG,
    saved_cursor=TIMESTAMP,
    run_no=IntegerType(),
)
_NESTED_LISTS = {"movies": list(ENTRY_LISTS), "person": ["films"], "genre": []}


def part_ends(rows: DataFrame, parts: int) -> list[int]:
    """Split timestamped rows into ``parts`` and return each one's max ``modified`` in microseconds.

    Parts are as evenly sized as possible without separating equal timestamps. A part left empty
    by this has the same upper bound as the previous one.
    """
    # Ties can be ordered arbitrarily, and a numeric tiebreaker is much more compact than an id.
    tiebreaker = "monotonically_increasing_id() AS row_no"
    timestamps, count = materialize_with_count(
        rows.selectExpr("0 AS all_rows", tiebreaker, "modified")
    )
    if not count:
        return []
    boundary_ranks = [-(-part * count // parts) for part in range(1, parts + 1)]
    ranked = number_rows(timestamps, ["all_rows"], ["modified", "row_no"], "place")
    boundary_rows = ranked.filter(col("place").isin(boundary_ranks))
    timestamp_by_rank = dict(
        boundary_rows.selectExpr("place", "unix_micros(modified)").collect()
    )
    return [timestamp_by_rank[rank] for rank in boundary_ranks]


@dataclass(frozen=True)
class InitialLoad:
    """Loads movies, people and genres in order, each in ``parts`` parts, recording every part."""

    sink: DocumentSink
    cursors: CursorStore
    parts: int
    transforms: Mapping[str, Transform] = field(default_factory=dict)

    def __post_init__(self):
        if self.parts < 1:
            raise ValueError("A load has at least one part.")

    @property
    def record(self) -> KeyedTable:
        """The audit table, with one row per loaded part, stored alongside the cursors."""
        state = self.cursors.table
        return KeyedTable(
            state.spark, f"{state.path}/parts", _PARTS_SCHEMA, ["index_name", "part_no"]
        )

    def run(
        self, catalogue: Catalogue, stop_after: tuple[str, int] | None = None
    ) -> None:
        """Load the unfinished parts, optionally stopping after ``(collection, part number)``."""
        saved_positions, last_run = self.cursors.load()
        positions = dict(saved_positions)
        run_no = last_run + 1
        if positions.get(polling.FILM_CURSOR) is None:
            # Every movie will be built from current people and genres, so skip their backlog.
            backlog = polling.compute_backlog(catalogue, positions, ["movies"])
            latest = catalogue.patiently(
                partial(polling.read_positions, backlog, "new_cursor")
            )
            positions |= {
                cursor: latest[cursor] for cursor in polling.RELATED_ENTITY_CURSORS
            }
        self.cursors.save(Progress(positions, run_no))

        last_collection, last_part = stop_after or (COLLECTIONS[-1], self.parts)
        for index_name in COLLECTIONS[: COLLECTIONS.index(last_collection) + 1]:
            self.sink.create(index_name)
            with scratch_scope():
                part_limit = last_part if index_name == last_collection else self.parts
                self._load_collection(catalogue, index_name, part_limit)

    def _load_collection(
        self, catalogue: Catalogue, index_name: str, last_part: int
    ) -> None:
        positions, run_no = self.cursors.load()
        cursor = polling.Cursor(index_name, SOURCE_TABLE[index_name])
        rows = catalogue.document_rows(index_name)
        upper_bounds = catalogue.patiently(partial(part_ends, rows, self.parts))
        source = polling.due_part(catalogue, positions, index_name)
        for part_no, upper_bound in enumerate(upper_bounds[:last_part], 1):
            if positions[cursor] is not None and upper_bound <= positions[cursor]:
                continue
            with scratch_scope():
                pending_rows = polling.changed_rows(source, positions, cursor)
                ids = pending_rows.filter(
                    f"modified <= timestamp_micros({upper_bound})"
                )
                counts = self._load_part(
                    rebuild(source, index_name, ids), index_name, run_no
                )
                audit_columns = [
                    f"{part_no} AS part_no",
                    f"timestamp_micros({upper_bound}) AS saved_cursor",
                ]
                self.record.upsert(counts.selectExpr("*", *audit_columns))
            positions = {**positions, cursor: upper_bound}
            self.cursors.save(Progress(positions, run_no))

    def _load_part(
        self, documents: DataFrame, index_name: str, run_no: int
    ) -> DataFrame:
        """Upsert the documents and return one row with the document and nested entry counts."""
        if transform := self.transforms.get(index_name):
            documents = transformed(documents, transform, index_name)
        documents = conform_to_schema(
            documents.withColumn("_cycle", lit(run_no)), index_name
        )
        if type(self.sink) is DocumentStore:
            documents = self.sink.upsert(index_name, documents)
        else:
            # Other sinks may not return the rows they wrote, so count a materialized copy.
            documents = materialize(documents)
            self.sink.upsert(index_name, documents)
        count_exprs = [
            f"coalesce(sum(array_size({name})), 0)"
            for name in _NESTED_LISTS[index_name]
        ]
        return documents.selectExpr(
            f"'{index_name}' AS index_name",
            "count_if(coalesce(_segment, 0) = 0) AS documents",
            f"{' + '.join(count_exprs) or '0L'} AS nested_entries",
            f"{run_no} AS run_no",
        )
