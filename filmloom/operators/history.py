"""Use the entity change log to build film version history and find upserts missed by polling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from filmloom.catalogue import Catalogue
from filmloom.frames import union_all
from filmloom.functions.values import HOUR, floor_timestamp
from filmloom.keys import filter_by_keys, exclude_by_keys
from filmloom.operators.changelog import IS_ENTITY_CHANGE
from filmloom.schemas import ENTITY_TABLES
from filmloom.scratch import materialize

_CONTENT = "struct(title, description, rating)"
_BLOCK_WINDOW = "OVER (PARTITION BY id, block ORDER BY change_id)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _summarise_blocks(events: DataFrame) -> DataFrame:
    """Compute the cross-block state for each block of a film's changes.

    Each row holds whether the block's first change is a version boundary, the number of versions
    opened in earlier blocks, and the time of the first boundary after the block.
    """
    ascending_window = "OVER (PARTITION BY id ORDER BY block)"
    later_blocks_window = (
        f"OVER (PARTITION BY id ORDER BY block DESC {_PRECEDING_ROWS_FRAME})"
    )
    return (
        events.groupBy("id", "block")
        .agg(
            expr("min_by(struct(content, committed_at), struct(change_id)) AS first"),
            expr("max_by(content, struct(change_id)) AS last_content"),
            expr("count(content) FILTER (WHERE NOT is_first) AS openings"),
            expr(
                "min_by(committed_at, change_id) FILTER (WHERE NOT is_first) AS turn_at"
            ),
        )
        .selectExpr(
            "*",
            f"NOT first.content <=> lag(last_content) {ascending_window} AS first_turns",
        )
        .selectExpr(
            "id",
            "block",
            "first_turns",
            "openings + int(first_turns AND first.content IS NOT NULL) AS openings",
            "if(first_turns, first.committed_at, turn_at) AS turn_at",
        )
        .selectExpr(
            "id",
            "block",
            "first_turns",
            f"sum(openings) {ascending_window} - openings AS earlier_versions",
            f"last(turn_at) IGNORE NULLS {later_blocks_window} AS later_turn_at",
        )
    )


def build_film_versions(films: DataFrame, changelog: DataFrame) -> DataFrame:
    """Build SCD Type 2 film history, with one row per run of changes with identical content.

    A change is a *version boundary* if its content (null after a delete) differs from the previous
    content. A boundary with non-null content opens a version, and the film's next boundary closes
    it. To avoid sorting a heavily edited film in a single task, boundaries are found within evenly
    sized range partitions (blocks) of the log, and only one summary row per film and block is
    sorted across blocks.
    """
    changes = changelog.filter(
        f"{IS_ENTITY_CHANGE} AND table_name = 'film_work'"
    ).selectExpr(
        "id",
        "change_id",
        "committed_at",
        f"if(op = 'upsert', {_CONTENT}, NULL) AS content",
    )
    partitioned_changes = changes.distinct().repartitionByRange("id", "change_id")
    partitioned_changes = partitioned_changes.withColumn("block", spark_partition_id())
    snapshot = films.selectExpr("id", f"{_CONTENT} AS content", "-1 AS block")
    changed_ids = changes.select("id").distinct()
    events = materialize(
        union_all([partitioned_changes, filter_by_keys(snapshot, "id", changed_ids)])
        .selectExpr(
            "*",
            f"row_number() {_BLOCK_WINDOW} = 1 AS is_first",
            f"NOT content <=> lag(content) {_BLOCK_WINDOW} AS differs",
        )
        .filter("is_first OR differs")
    )
    versions = (
        events.join(_summarise_blocks(events), ["id", "block"])
        .filter("first_turns OR NOT is_first")
        .selectExpr(
            "id",
            f"int(earlier_versions + count(content) {_BLOCK_WINDOW}) AS version_no",
            "content",
            "committed_at AS valid_from",
            f"coalesce(lead(committed_at) {_BLOCK_WINDOW}, later_turn_at) AS valid_to",
        )
        .filter("content IS NOT NULL")
    )
    unchanged = exclude_by_keys(snapshot, "id", changed_ids).selectExpr(
        "id", "1 AS version_no", "content"
    )
    history = union_all([versions, unchanged])
    return history.select("id", "version_no", "content.*", "valid_from", "valid_to")


def simulate_upsert_polling(
    catalogue: Catalogue, changelog: DataFrame, poll_interval: int = HOUR
) -> DataFrame:
    """Return each delivered upsert with ``cursor_at``, the high-water mark of a periodic poller."""
    poll = floor_timestamp("committed_at", poll_interval).alias("poll")
    upserts = changelog.filter(f"{IS_ENTITY_CHANGE} AND op = 'upsert'")
    upserts = upserts.select("change_id", "table_name", "id", "modified", poll)
    # Initial snapshot rows have a null poll, so they sort first.
    snapshots = [
        catalogue[t].selectExpr(f"'{t}' AS table_name", "modified")
        for t in ENTITY_TABLES
    ]
    earlier_polls_window = (
        f"OVER (PARTITION BY table_name ORDER BY poll {_PRECEDING_ROWS_FRAME})"
    )
    cursors = materialize(
        union_all([upserts, *snapshots])
        .groupBy("table_name", "poll")
        .agg(expr("max(modified) AS newest"))
        .selectExpr(
            "table_name", "poll", f"max(newest) {earlier_polls_window} AS cursor_at"
        )
    )
    return upserts.join(cursors, ["table_name", "poll"])


def find_missed_upserts(upserts: DataFrame) -> DataFrame:
    """Return upserts whose ``modified`` is null or not later than the polling cursor.

    Expects the output of `simulate_upsert_polling`. ``healed`` indicates whether polling captured
    a later upsert of the same row.
    """
    row_key = ["table_name", "id"]
    is_missed = "(modified IS NULL OR (modified <= cursor_at) IS TRUE)"
    last_seen = (
        upserts.filter(f"NOT {is_missed}")
        .groupBy(row_key)
        .agg(expr("max(change_id) AS seen"))
    )
    return (
        upserts.filter(is_missed)
        .distinct()
        .join(materialize(last_seen), row_key, "left")
        .selectExpr(
            "change_id",
            *row_key,
            "modified",
            "cursor_at",
            "(seen > change_id) IS TRUE AS healed",
        )
    )
