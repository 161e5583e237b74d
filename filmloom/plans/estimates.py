"""Approximate aggregation jobs using fixed-size sketches that merge without shuffling rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from filmloom.catalogue import filter_with_modified_time
from filmloom.functions.values import valid_rating_or_null
from filmloom.keys import filter_by_keys
from filmloom.operators.entries import movie_genres
from filmloom.plans import job
from filmloom.scratch import materialize_with_metric
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table

# 2^14 registers give a standard error below 1%.
_HYPERLOGLOG_BITS = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 1_000

# Pre-aggregate the per-task term sketches into this many groups so no single task merges them all.
_SKETCH_GROUPS = 500


@job
def approx_genre_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact movie count and approximate distinct person count per genre."""
    catalogue = read_catalogue(spark, data_dir)
    genres = movie_genres(catalogue).selectExpr("id AS film_work_id", "genre_id")
    sketch = hll_sketch_agg("person", _HYPERLOGLOG_BITS)
    person_counts = (
        filter_by_keys(catalogue.person_film_work, "person_id", catalogue.person)
        .select("film_work_id", xxhash64("person_id").alias("person"))
        .join(genres, "film_work_id")
        .groupBy("genre_id")
        .agg(hll_sketch_estimate(sketch).alias("people"))
    )
    movie_counts = genres.groupBy("genre_id").agg(count("*").alias("movies"))
    return movie_counts.join(person_counts, "genre_id", "left").fillna(0)


@job
def approx_rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rated movie count and approximate p10, p50 and p90 ratings per genre."""
    catalogue = read_catalogue(spark, data_dir)
    rated_films = catalogue.film_work.filter(valid_rating_or_null("rating").isNotNull())
    percentiles = percentile_approx("rating", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    return (
        movie_genres(catalogue)
        .join(rated_films, "id")
        .groupBy("genre_id")
        .agg(count("*").alias("rated"), percentiles.alias("p"))
        .selectExpr("genre_id", "rated", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90")
    )


@job
def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find likely stop words: description terms with estimated relative frequency >= ``share``.

    Each sketch's error is at most 7 times its term count divided by its capacity. The capacity
    is chosen to keep the total error below a quarter of the threshold.
    """
    movies = filter_with_modified_time(read_table(spark, data_dir, "film_work"))
    terms = explode(read_analyzer(spark, data_dir).terms("description"))
    capacity = round(30 / share)
    top_terms_by_group, total_terms = materialize_with_metric(
        movies.select(terms.alias("term"))
        .withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k(term, {capacity}, {capacity}) AS top"),
            expr("count(*) AS n"),
        ),
        "coalesce(sum(n), 0)",
    )
    return (
        top_terms_by_group.selectExpr("inline(top) AS (term, count)")
        .groupBy("term")
        .agg(expr("sum(count) AS occurrences"), expr(f"{total_terms}L AS total_terms"))
        .filter(f"occurrences >= {share} * total_terms")
    )
