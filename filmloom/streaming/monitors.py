"""Streaming jobs that monitor the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from filmloom.frames import union_all
from filmloom.functions.values import HOUR, MINUTE, floor_timestamp
from filmloom.schemas import TIMESTAMP, LONG, TEXT, record
from filmloom.scratch import materialize
from filmloom.sinks.tables import AppendTable, KeyedTable
from filmloom.streaming.job import StreamJob

LATENESS_THRESHOLD = MINUTE
BURST_GAP = 10 * MINUTE
MATCH_WINDOW = 5 * MINUTE

_HOURLY_LAG_SCHEMA = record(
    table_name=TEXT,
    hour_start=TIMESTAMP,
    changes=LONG,
    deletes=LONG,
    undated=LONG,
    late=LONG,
    max_lag_micros=LONG,
)
_BURSTS_SCHEMA = record(
    table_name=TEXT,
    id=TEXT,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    changes=LONG,
    last_change_id=LONG,
)
_FLAGS_SCHEMA = record(
    change_id=LONG, committed_at=TIMESTAMP, table_name=TEXT, op=TEXT, film_work_id=TEXT
)
_FILM_EDITS_SCHEMA = record(film_work_id=TEXT, committed_at=TIMESTAMP, edited_at=LONG)


class ChangeLag(StreamJob):
    """Tracks change counts and the lag from ``modified`` to commit time, per table and hour."""

    logs = ("entity_changes",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = KeyedTable(
            spark, f"{root}/hours", _HOURLY_LAG_SCHEMA, ["table_name", "hour_start"]
        )

    def prepare(self, entity_log: DataFrame) -> DataFrame:
        lag_expr = "if(op = 'upsert', unix_micros(committed_at) - unix_micros(modified), NULL) AS lag"
        hour_start = floor_timestamp("committed_at", HOUR).alias("hour_start")
        return (
            entity_log.select(
                "change_id", "table_name", "op", hour_start, expr(lag_expr)
            )
            .dropDuplicates(["change_id"])
            .groupBy("table_name", "hour_start")
            .agg(
                expr("count(*) AS changes"),
                expr("count_if(op = 'delete') AS deletes"),
                expr("count_if(op = 'upsert' AND lag IS NULL) AS undated"),
                expr(f"count_if(lag > {LATENESS_THRESHOLD}) AS late"),
                expr("max(lag) AS max_lag_micros"),
            )
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


class EditBursts(StreamJob):
    """Sessionizes each entity's edits into bursts separated by more than `BURST_GAP`.

    New edits are pre-aggregated into one interval per time bucket of that length, then merged with
    the entity's stored bursts. This limits the merge to two intervals per entity and bucket,
    regardless of edit frequency, and a late edit can still merge two existing bursts.
    """

    logs = ("entity_changes",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.bursts = KeyedTable(
            spark, f"{root}/bursts", _BURSTS_SCHEMA, ["table_name", "id"], hash_by="id"
        )

    def prepare(self, entity_log: DataFrame) -> DataFrame:
        return entity_log.selectExpr(
            *self.bursts.key,
            "committed_at AS first_at",
            "committed_at AS last_at",
            "1L AS changes",
            "change_id AS last_change_id",
        ).dropDuplicates(["last_change_id"])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        bucketed_df = batch_df.withColumn(
            "group", floor_timestamp("first_at", BURST_GAP)
        )
        new_intervals_df = materialize(self._united(bucketed_df))
        candidates_df = self.bursts.read(
            version - 1, self.bursts.partitions_of(new_intervals_df)
        )
        existing_df = candidates_df.join(new_intervals_df, self.bursts.key, "left_semi")
        entity_window = Window.partitionBy(self.bursts.key).orderBy("first_at")
        preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
        is_new_burst = expr(f"unix_micros(first_at) - unix_micros(reach) > {BURST_GAP}")
        intervals_df = (
            existing_df.unionByName(new_intervals_df)
            .withColumn("reach", F.max("last_at").over(preceding_window))
            .withColumn("group", count_if(is_new_burst).over(entity_window))
        )
        self.bursts.upsert(self._united(intervals_df), version=version)

    def _united(self, intervals_df: DataFrame) -> DataFrame:
        merged_df = intervals_df.groupBy(*self.bursts.key, "group").agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(changes) AS changes"),
            expr("max(last_change_id) AS last_change_id"),
        )
        return merged_df.drop("group")

    def result(self) -> DataFrame:
        return self.bursts.read()


def _join_film_edits(
    link_edits_df: DataFrame, film_edits_df: DataFrame, how: str
) -> DataFrame:
    """Range-join link edits to edits of the same film within `MATCH_WINDOW`.

    A film's edits in one time bucket of that length match one contiguous interval. Each interval is
    joined on the buckets it overlaps, so a link edit is compared with at most three intervals, even
    for a frequently edited film.
    """
    intervals_df = (
        film_edits_df.filter("edited_at IS NOT NULL")
        .withColumn("own", expr(f"floor(edited_at / {MATCH_WINDOW})"))
        .groupBy(expr("film_work_id AS film"), "own")
        .agg(
            expr(f"min(edited_at) - {MATCH_WINDOW} AS earliest"),
            expr(f"max(edited_at) + {MATCH_WINDOW} AS latest"),
        )
        .selectExpr("*", "explode(array(own - 1, own, own + 1)) AS slot")
    )
    join_condition = f"""film_work_id = film
        AND floor(unix_micros(committed_at) / {MATCH_WINDOW}) = slot
        AND unix_micros(committed_at) BETWEEN earliest AND latest"""
    return link_edits_df.join(intervals_df, expr(join_condition), how)


class UnnoticedLinkEdits(StreamJob):
    """Flags link edits that have no timestamped edit of the same film within `MATCH_WINDOW`.

    A flag is cleared if a matching film edit arrives late. Edits and flags are partitioned by
    commit hour, so a batch reads only the partitions for its own and adjacent hours.
    """

    logs = ("entity_changes", "link_changes")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        hour_expr = f"unix_micros(committed_at) div {HOUR}"
        self.edits = AppendTable(
            spark, f"{root}/film_edits", _FILM_EDITS_SCHEMA, hash_by=hour_expr
        )
        key = ["change_id", "committed_at"]
        self.unnoticed = KeyedTable(
            spark, f"{root}/unnoticed", _FLAGS_SCHEMA, key, hash_by=hour_expr
        )

    def prepare(self, entity_log: DataFrame, link_log: DataFrame) -> DataFrame:
        film_edits_df = entity_log.filter(
            "table_name = 'film_work' AND op = 'upsert' AND modified IS NOT NULL"
        ).selectExpr(
            "id AS film_work_id",
            "committed_at",
            "unix_micros(committed_at) AS edited_at",
        )
        return union_all([film_edits_df, link_log.select(_FLAGS_SCHEMA.names)])

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df = materialize(batch_df)
        self.edits.append(batch_df.filter("edited_at IS NOT NULL"), version)
        tolerance = f"INTERVAL {MATCH_WINDOW} MICROSECONDS"
        window_bounds_df = batch_df.selectExpr(
            f"explode(array(committed_at - {tolerance}, committed_at + {tolerance})) AS committed_at"
        )
        film_edits_df, flags_df = (
            table.read(partitions=table.partitions_of(window_bounds_df))
            for table in (self.edits, self.unnoticed)
        )
        link_edits_df = (
            batch_df.filter("edited_at IS NULL").drop("edited_at").distinct()
        )
        unmatched_df = _join_film_edits(link_edits_df, film_edits_df, "left_anti")
        resolved_df = _join_film_edits(flags_df, batch_df, "left_semi")
        self.unnoticed.upsert(unmatched_df, replacing=resolved_df)

    def result(self) -> DataFrame:
        return self.unnoticed.read()
