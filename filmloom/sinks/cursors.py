"""Persistent storage for sync cursors."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from filmloom.frames import create_literal_frame
from filmloom.operators.polling import STATE_KEYS, Positions, read_positions
from filmloom.schemas import TIMESTAMP, TEXT, record
from filmloom.sinks.tables import AppendTable

_SCHEMA = record(state_key=TEXT, modified=TIMESTAMP, cycle=IntegerType())


class Progress(NamedTuple):
    """Cursor positions and the number of the last cycle that advanced any cursor."""

    positions: Positions
    cycle: int = 0


class CursorStore:
    """A state table with one row per cursor, fully overwritten on each save.

    Before the first save, cursors are read from ``initial_state``, the state table of a previous
    sync, which is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial_state: DataFrame | None = None
    ):
        self.table = AppendTable(spark, path, _SCHEMA)
        self.initial = initial_state

    def load(self) -> Progress:
        """Load the most recently saved progress."""
        if self.table.version() is None:
            return Progress(
                {} if self.initial is None else read_positions(self.initial)
            )
        rows = (
            self.table.read()
            .selectExpr("state_key", "unix_micros(modified)", "cycle")
            .collect()
        )
        positions_by_key = {state_key: position for state_key, position, _ in rows}
        return Progress(
            {cursor: positions_by_key[key] for cursor, key in STATE_KEYS.items()},
            rows[0].cycle,
        )

    def save(self, progress: Progress) -> None:
        """Save all five cursors in a single write."""
        rows = [
            (key, progress.positions.get(cursor)) for cursor, key in STATE_KEYS.items()
        ]
        self.table.replace(
            create_literal_frame(
                self.table.spark, ["state_key", "position"], rows
            ).selectExpr(
                "state_key",
                "timestamp_micros(bigint(position)) AS modified",
                f"{progress.cycle} AS cycle",
            )
        )
