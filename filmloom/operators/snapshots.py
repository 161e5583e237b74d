"""End-of-day snapshots of movie documents.

The full catalogue is never built for any day. Each row and link is converted to validity periods,
and a list entry is valid while both its link and its person or genre are. A movie is built only
for the days on which one of its periods starts or ends. Days are UTC days since the epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from filmloom.catalogue import Catalogue
from filmloom.frames import quoted, union_all
from filmloom.functions.values import DAY
from filmloom.operators.changelog import IS_ENTITY_CHANGE, IS_LINK_CHANGE, NOT_DELETED
from filmloom.operators.documents import aggregate_film_links, movie_field_exprs
from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.schemas import DOCUMENT_SCHEMAS, LISTED_ROLES, MOVIE_LISTS
from filmloom.scratch import materialize

# Sentinel days for the initial table state and for the end of an open-ended period.
_AT_FIRST, _NEVER = -(1 << 40), 1 << 40


def _states_to_periods(states: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Collapse each key's daily ``state`` into ``[since, until)`` periods, dropping null states."""
    day_window = f"OVER (PARTITION BY {', '.join(key_columns)} ORDER BY day)"
    return (
        states.selectExpr("*", f"state <=> lag(state) {day_window} AS unchanged")
        .filter("NOT unchanged")
        .selectExpr(
            *key_columns,
            "state",
            "day AS since",
            f"lead(day, 1, {_NEVER}) {day_window} AS until",
        )
        .filter("state IS NOT NULL")
    )


def _build_validity_periods(
    base_df: DataFrame, changes: DataFrame, key_columns: Sequence[str], state_expr: str
) -> DataFrame:
    """Return each key's validity periods, with the value of the SQL expression ``state_expr``.

    The end-of-day state comes from the change with the highest ``change_id`` committed by then.
    Changes are pre-aggregated by day, so a frequently updated key contributes one row per day.
    """
    commit_micros = "unix_micros(committed_at)"
    day_expr = f"coalesce(({commit_micros} - pmod({commit_micros}, {DAY})) div {DAY}, {_AT_FIRST}) AS day"
    # Base table rows have a null change_id, which sorts lowest in a struct comparison.
    latest_per_day = (
        union_all([base_df, changes])
        .groupBy(*key_columns, expr(day_expr))
        .agg(
            expr(
                f"max(struct(change_id, if({NOT_DELETED}, {state_expr}, NULL) AS state)) AS last"
            )
        )
    )
    latest_state_expr = f"(max(last) OVER (PARTITION BY {', '.join(key_columns)} ORDER BY day)).state AS state"
    return _states_to_periods(
        latest_per_day.selectExpr(*key_columns, "day", latest_state_expr), key_columns
    )


def _build_entry_periods(
    link_periods: DataFrame, entity_periods: DataFrame, join_key: str, kind_expr: str
) -> DataFrame:
    """Intersect the validity periods of links with those of the people or genres they reference."""
    name_periods = materialize(
        entity_periods.selectExpr("id", "state.name", "since AS first", "until AS end")
    )
    return link_periods.join(
        name_periods, expr(f"{join_key} = id AND first < until AND since < end")
    ).selectExpr(
        "film_work_id",
        f"{kind_expr} AS kind",
        "id",
        "name",
        "greatest(since, first) AS since",
        "least(until, end) AS until",
    )


def build_daily_movie_versions(
    catalogue: Catalogue, entity_log: DataFrame, link_log: DataFrame
) -> DataFrame:
    """Return one row per movie document version (SCD Type 2), based on end-of-day state.

    ``valid_from`` is null for versions from the base tables, and ``valid_to`` for current versions.
    Changes that are reverted the same day or do not affect the document create no new version.
    """
    change_log = union_all(
        [entity_log.filter(IS_ENTITY_CHANGE), link_log.filter(IS_LINK_CHANGE)]
    )
    catalogue, change_log = catalogue.packed(), pack_keys(change_log)

    def build_periods(
        table: str, key_columns: Sequence[str], state_expr: str = "true"
    ) -> DataFrame:
        return _build_validity_periods(
            catalogue[table],
            change_log.filter(f"table_name = '{table}'"),
            key_columns,
            state_expr,
        )

    film_state_expr = "if(modified IS NULL, NULL, struct(title, description, rating))"
    films = materialize(build_periods("film_work", ["id"], film_state_expr))
    credits = build_periods("person_film_work", ["film_work_id", "person_id", "role"])
    people = build_periods("person", ["id"], "struct(full_name AS name)")
    genre_links = build_periods("genre_film_work", ["film_work_id", "genre_id"])
    genres = build_periods("genre", ["id"], "struct(name)")
    listed_credits = credits.filter(f"role IN ({quoted(LISTED_ROLES)})")
    credit_entries = _build_entry_periods(listed_credits, people, "person_id", "role")
    entries = materialize(
        credit_entries.union(
            _build_entry_periods(genre_links, genres, "genre_id", "'genre'")
        )
    )

    change_days = materialize(
        union_all([films.selectExpr("id AS film_work_id", "since", "until"), entries])
        .selectExpr("film_work_id AS film", "explode(array(since, until)) AS day")
        .filter(f"day < {_NEVER}")
        .distinct()
    )
    all_periods = union_all([entries, films.withColumnRenamed("id", "film_work_id")])
    valid_on_day = expr("film_work_id = film AND since <= day AND day < until")
    snapshot_rows = all_periods.join(change_days, valid_on_day, "right").withColumn(
        "film_work_id", col("film")
    )
    documents = (
        aggregate_film_links(snapshot_rows, MOVIE_LISTS, "day", carried=["state"])
        .selectExpr("*", "state.*")
        .selectExpr(
            "id",
            "day",
            f"if(state IS NULL, NULL, struct({', '.join(movie_field_exprs())})) AS state",
        )
    )
    versions = _states_to_periods(documents, ["id"]).selectExpr(
        "id",
        "row_number() OVER (PARTITION BY id ORDER BY since) AS version_no",
        f"date_from_unix_date(nullif(since, {_AT_FIRST})) AS valid_from",
        f"date_from_unix_date(nullif(until, {_NEVER})) AS valid_to",
        *(f"state.{name}" for name in DOCUMENT_SCHEMAS["movies"].names[1:]),
    )
    return unpack_keys(versions)
