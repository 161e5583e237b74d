"""Jobs for the catalogue's browse pages: facets, top-rated lists and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from filmloom.functions.values import valid_rating_or_null
from filmloom.operators.credits import summarise_careers
from filmloom.operators.documents import build_film_lists
from filmloom.operators.entries import movie_genres
from filmloom.operators.facets import FACET_SIZE, get_top_buckets, count_facet_values
from filmloom.operators.ordering import top_per_group
from filmloom.plans import job
from filmloom.schemas import NAME_LISTS
from filmloom.scratch import materialize
from filmloom.sources.tables import read_catalogue


@job
def facet_terms(
    spark: SparkSession, data_dir: str, size: int = FACET_SIZE
) -> DataFrame:
    """Count movies per genre name, most frequent first."""
    counts = count_facet_values(read_catalogue(spark, data_dir), ["genre"])
    return get_top_buckets(counts, [], size).withColumnRenamed("name", "genre_name")


@job
def facet_people(
    spark: SparkSession, data_dir: str, size: int = FACET_SIZE
) -> DataFrame:
    """Return the top director, actor and writer names by movie count."""
    counts = count_facet_values(read_catalogue(spark, data_dir), NAME_LISTS)
    return get_top_buckets(counts, ["field"], size)


@job
def genre_top_rated(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top-rated movies per genre. Directors are looked up only for those movies."""
    catalogue = read_catalogue(spark, data_dir)
    films = catalogue.film_work.select(
        "id", "title", valid_rating_or_null("rating").alias("imdb_rating")
    )
    rated_movies = movie_genres(catalogue).join(
        films.filter("imdb_rating IS NOT NULL"), "id"
    )
    sort_order = [desc("imdb_rating"), asc_nulls_last("title"), "id"]
    top_movies = materialize(
        top_per_group(rated_movies, ["genre_id"], sort_order, size, "movie_rank")
    )
    directors = build_film_lists(catalogue.narrowed("movies", top_movies), ["director"])
    movie_exprs = [
        "id",
        "title",
        "imdb_rating",
        "coalesce(director, array()) AS director",
    ]
    return top_movies.join(directors, "id", "left").selectExpr(
        "genre_id", "genre_name", "movie_rank", *movie_exprs
    )


@job
def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a career summary per person: movies by role, mean rating and top-rated movie."""
    return summarise_careers(read_catalogue(spark, data_dir))
