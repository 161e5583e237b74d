"""Streaming jobs that maintain search statistics and match edits against saved searches."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.functions.analysis import Analyzer
from filmloom.operators.changelog import (
    IS_ENTITY_CHANGE,
    IS_LINK_CHANGE,
    NOT_DELETED,
    get_state_transitions,
)
from filmloom.operators.facets import count_facet_values
from filmloom.operators.indexing import count_terms, postings
from filmloom.operators.requests import analyse_requests
from filmloom.schemas import LONG, TEXT, record
from filmloom.sinks.tables import CounterTable, KeyedTable
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table
from filmloom.streaming.job import StreamJob
from filmloom.streaming.journal import Journal

FILM_TEXT_FIELDS = ["title", "description"]


class GenreFacet(StreamJob):
    """Maintains the movie count per genre name as genre links are inserted and deleted.

    Each batch processes only the affected films. A count changes when a film gains its first link
    to a genre with that name, or loses its last.
    """

    logs = ("link_changes",)

    def __init__(self, spark: SparkSession, root: str, catalogue: Catalogue):
        super().__init__(spark, root)
        self.genres = catalogue.genre
        snapshot = catalogue.replacing(
            film_work=filter_with_modified_time(catalogue.film_work).select("id")
        )
        lookups = {"film_work": ["id"], "genre_film_work": ["film_work_id"]}
        self.journal = Journal(spark, f"{root}/journal", snapshot, lookups)
        schema = record(genre_name=TEXT, old_count=LONG, doc_count=LONG)
        self.facet = CounterTable(spark, f"{root}/facet", schema, ["genre_name"])
        if self.facet.version() is None:
            initial_df = count_facet_values(catalogue, ["genre"])
            self.facet.add(
                initial_df.selectExpr(
                    "*", "name AS genre_name", "doc_count AS old_count"
                )
            )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        return cls(spark, root, read_catalogue(spark, data_dir))

    def prepare(self, link_log: DataFrame) -> DataFrame:
        changes_df = link_log.filter(
            f"{IS_LINK_CHANGE} AND table_name = 'genre_film_work'"
        )
        return changes_df.select(
            "change_id", "table_name", "op", "film_work_id", "genre_id"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.journal.add(batch_df, version)["genre_film_work"]
        film_ids = batch_df.selectExpr("film_work_id AS id").distinct()
        history_df = self.journal.rows_with(
            "genre_film_work", "film_work_id", film_ids, version - 1
        )
        movies_df = self.journal.rows_with("film_work", "id", film_ids, version - 1)
        transitions_df = get_state_transitions(
            history_df, batch_df, ["film_work_id", "genre_id"], NOT_DELETED
        )
        deltas_df = (
            transitions_df.join(self.genres, expr("genre_id = id AND name IS NOT NULL"))
            .groupBy("film_work_id", expr("name AS genre_name"))
            .agg(expr("int(bool_or(after)) - int(bool_or(before) IS TRUE) AS move"))
            .filter("move != 0")
            .join(movies_df.selectExpr("id AS film_work_id"), "film_work_id")
        )
        self.facet.add(
            deltas_df.groupBy("genre_name").agg(expr("sum(move) AS doc_count")), version
        )

    def result(self) -> DataFrame:
        return self.facet.read()


class TermStatistics(StreamJob):
    """Incrementally maintains term statistics for film titles and descriptions.

    Each batch analyses only the changed films, adding their new term counts and subtracting the old.
    """

    logs = ("entity_changes",)

    def __init__(
        self, spark: SparkSession, root: str, films: DataFrame, analyzer: Analyzer
    ):
        super().__init__(spark, root)
        self.analyzer = analyzer
        self.journal = Journal(
            spark, f"{root}/journal", {"film_work": films}, {"film_work": ["id"]}
        )
        schema = record(field=TEXT, term=TEXT, df=LONG, total_tf=LONG)
        self.statistics = CounterTable(
            spark, f"{root}/term_stats", schema, ["field", "term"]
        )
        if self.statistics.version() is None:
            initial_df = filter_with_modified_time(films).selectExpr(
                "1 AS sign", *FILM_TEXT_FIELDS
            )
            self.statistics.add(self._counts(initial_df))

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        films = read_table(spark, data_dir, "film_work")
        return cls(spark, root, films, read_analyzer(spark, data_dir))

    def prepare(self, entity_log: DataFrame) -> DataFrame:
        changes_df = entity_log.filter(
            f"{IS_ENTITY_CHANGE} AND table_name = 'film_work'"
        )
        return changes_df.select(
            "change_id", "table_name", "op", "id", "modified", *FILM_TEXT_FIELDS
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df = self.journal.add(batch_df, version)["film_work"]
        history_df = self.journal.rows_with(
            "film_work", "id", batch_df.select("id").distinct(), version - 1
        )
        texts_expr = f"if({NOT_DELETED} AND modified IS NOT NULL, ({', '.join(FILM_TEXT_FIELDS)}), NULL)"
        signed_texts_df = (
            get_state_transitions(history_df, batch_df, ["id"], texts_expr)
            .filter("NOT before <=> after")
            .selectExpr("stack(2, -1, before, 1, after) AS (sign, texts)")
            .select("sign", "texts.*")
        )
        self.statistics.add(self._counts(signed_texts_df), version)

    def _counts(self, signed_texts_df: DataFrame) -> DataFrame:
        texts_df = signed_texts_df.unpivot("sign", FILM_TEXT_FIELDS, "field", "text")
        movie_texts_df = texts_df.selectExpr("'movies' AS index_name", "*")
        return count_terms(postings(movie_texts_df, self.analyzer), "sign")

    def result(self) -> DataFrame:
        return self.statistics.read()


class SearchAlerts(StreamJob):
    """Emits one alert per saved search and film with a matching edit.

    Edits are joined to searches on field and term. Spark's state store handles deduplication and
    the running aggregates, so each batch contains only new or updated alerts.
    """

    logs = ("entity_changes",)

    def __init__(
        self, spark: SparkSession, root: str, requests_df: DataFrame, analyzer: Analyzer
    ):
        super().__init__(spark, root)
        self.analyzer = analyzer
        saved_searches_df = requests_df.filter(
            "kind = 'match' AND index_name = 'movies'"
        )
        self.wanted = analyse_requests(saved_searches_df, analyzer).terms
        schema = record(
            request_id=LONG, id=TEXT, first_change_id=LONG, matching_changes=LONG
        )
        self.alerts = KeyedTable(spark, f"{root}/alerts", schema, ["request_id", "id"])

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        requests_df = read_table(spark, data_dir, "search_requests")
        return cls(spark, root, requests_df, read_analyzer(spark, data_dir))

    def prepare(self, entity_log: DataFrame) -> DataFrame:
        edits_df = entity_log.filter("table_name = 'film_work' AND op = 'upsert'")
        texts_df = edits_df.unpivot(
            ["change_id", "id"], FILM_TEXT_FIELDS, "field", "text"
        )
        return (
            postings(texts_df, self.analyzer)
            .join(self.wanted, ["field", "term"])
            .select("request_id", "id", "change_id")
            .dropDuplicates(["request_id", "change_id"])
            .groupBy("request_id", "id")
            .agg(
                expr("min(change_id) AS first_change_id"),
                expr("count(*) AS matching_changes"),
            )
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.alerts.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
