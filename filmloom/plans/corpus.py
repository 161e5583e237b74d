"""Jobs that analyse the text of the collections and maintain the term index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, isnull

from filmloom.catalogue import filter_with_modified_time
from filmloom.frames import run_concurrently, union_all
from filmloom.functions import bm25
from filmloom.functions.analysis import Tokenizer, raw_tokens
from filmloom.operators.documents import build_film_lists
from filmloom.operators.indexing import (
    FIELD_KEY,
    TermIndex,
    build_catalogue_postings,
    postings,
)
from filmloom.operators.ordering import top_per_group
from filmloom.operators.units import UNIT_KEY, extract_catalogue_strings
from filmloom.operators.vocabulary import find_significant_terms
from filmloom.plans import job
from filmloom.scratch import scratch_folder
from filmloom.sinks.search_store import SearchStore
from filmloom.sources.tables import (
    read_analyzer,
    read_catalogue,
    read_change_set,
    read_table,
)


def _build_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    token_postings = build_catalogue_postings(
        read_catalogue(spark, data_dir), Tokenizer()
    )
    return token_postings.selectExpr(
        *UNIT_KEY, "term AS token", "tf AS occurrences", "dl AS unit_tokens"
    )


def _build_term_index(spark: SparkSession, data_dir: str) -> TermIndex:
    catalogue = read_catalogue(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    return TermIndex.of(build_catalogue_postings(catalogue, analyzer))


@job
def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased tokens per unit for every text field in the three collections."""
    return _build_token_table(spark, data_dir).drop("unit_tokens")


@job
def corpus_stop_filter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token table without stop words, and report dropped token counts per field.

    Retained tokens go to the ``kept=true`` partition of ``target``, and stop words to ``kept=false``.
    """
    target = target or scratch_folder(spark, "tokens")
    stop_words = read_table(spark, data_dir, "stop_words").filter(
        "lang IN ('en', 'ru')"
    )
    flagged_tokens = _build_token_table(spark, data_dir).join(
        stop_words.toDF("token", "lang"), "token", "left"
    )
    flagged_tokens = flagged_tokens.withColumn("kept", isnull("lang"))
    flagged_tokens.write.partitionBy("kept").parquet(target)

    stored_tokens = spark.read.schema(flagged_tokens.schema).parquet(target)
    empty_unit_flags = (
        stored_tokens.filter("NOT kept")
        .groupBy(*UNIT_KEY, "unit_tokens")
        .agg(expr("sum(occurrences) = unit_tokens AS emptied"))
    )
    return (
        union_all([stored_tokens, empty_unit_flags])
        .groupBy(FIELD_KEY)
        .agg(
            expr("sum(occurrences) AS tokens"),
            expr("sum(if(lang = 'en', occurrences, 0)) AS dropped_en"),
            expr("sum(if(lang = 'ru', occurrences, 0)) AS dropped_ru"),
            expr("sum(if(kept, occurrences, 0)) AS kept"),
            expr("count_if(emptied) AS emptied_units"),
        )
    )


@job
def corpus_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct token to its index term, or to the stop word list that removes it."""
    string_counts = (
        extract_catalogue_strings(read_catalogue(spark, data_dir))
        .groupBy("text")
        .count()
    )
    vocabulary = (
        string_counts.select("count", explode(raw_tokens("text")).alias("token"))
        .groupBy(expr("lower(token) AS token"))
        .agg(expr("sum(count) AS occurrences"))
    )
    traced_tokens = vocabulary.withColumn(
        "traced", read_analyzer(spark, data_dir).trace("token")
    )
    return traced_tokens.select("token", "traced.*", "occurrences")


@job
def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency (in units), occurrence count and IDF per field and term."""
    return _build_term_index(spark, data_dir).term_stats().drop("avgdl")


@job
def corpus_field_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, vocabulary and length statistics for each searchable field."""
    return _build_term_index(spark, data_dir).field_stats()


@job
def search_index_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the three collections with a full-text index, and return its postings."""
    target = target or scratch_folder(spark, "search")
    store = SearchStore(spark, target, read_analyzer(spark, data_dir))
    store.build(read_catalogue(spark, data_dir))
    return store.index().postings.drop("leads")


@job
def search_index_update(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the logged changes to a stored index, and return the changed movie term counts.

    If ``target`` has no index yet, a movies index is first built from the base tables.
    """
    catalogue = read_catalogue(spark, data_dir)
    target = target or scratch_folder(spark, "search")
    store = SearchStore(spark, target, read_analyzer(spark, data_dir))
    tasks = [
        partial(store.built, catalogue, ["movies"]),
        partial(read_change_set, spark, data_dir),
    ]
    _, changes = run_concurrently(spark, tasks)
    return (
        store.update(catalogue, changes)
        .filter("index_name = 'movies'")
        .drop("index_name")
    )


@job
def genre_significant_terms(
    spark: SparkSession, data_dir: str, size: int = 10, min_movies: int = 3
) -> DataFrame:
    """Return each genre's most significant description terms relative to the whole catalogue."""
    catalogue = read_catalogue(spark, data_dir)
    movies = filter_with_modified_time(catalogue.film_work).join(
        build_film_lists(catalogue, ["genre"]), "id", "left"
    )
    descriptions = movies.selectExpr("genre.id AS groups", "description AS text")
    scored_terms = find_significant_terms(
        postings(descriptions, read_analyzer(spark, data_dir)), min_movies
    )
    top_terms = top_per_group(
        scored_terms, ["group"], [bm25.score_desc("score"), "term"], size, "term_rank"
    )
    return top_terms.selectExpr(
        "group AS genre_id", "term_rank", "term", "group_df AS genre_df", "df", "score"
    )
