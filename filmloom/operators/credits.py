"""Career summaries and collaborations derived from film credits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.functions.values import valid_rating_or_null
from filmloom.keys import filter_by_keys
from filmloom.schemas import PLACEHOLDER
from filmloom.scratch import materialize

_CAREER_ROLES = ("actor", "writer", "director")


def exclude_placeholder_people(catalogue: Catalogue) -> DataFrame:
    """Filter out the placeholders for unknown people, which would link unrelated films."""
    return catalogue.person.filter(f"full_name IS DISTINCT FROM '{PLACEHOLDER}'")


def real_credits(catalogue: Catalogue) -> DataFrame:
    """Return the distinct links between existing films and existing, non-placeholder people."""
    links = filter_by_keys(
        catalogue.person_film_work.distinct(),
        "person_id",
        exclude_placeholder_people(catalogue),
    )
    return filter_by_keys(links, "film_work_id", catalogue.film_work)


def _select_ratings(films: DataFrame) -> DataFrame:
    return films.select(
        expr("id AS film_work_id"), valid_rating_or_null("rating").alias("rating")
    )


def summarise_careers(catalogue: Catalogue) -> DataFrame:
    """Return each person's total and per-role movie counts, mean rating and top-rated movie.

    Only people and movies with a modified time are included.
    """
    movies = filter_with_modified_time(catalogue.film_work)
    count_cols = ["movies", *(f"as_{role}" for role in _CAREER_ROLES)]
    top_rated_sql = (
        "min(struct(-rating, film_work_id)) FILTER (WHERE rating IS NOT NULL)"
    )
    summaries = (
        catalogue.person_film_work.groupBy("person_id", "film_work_id")
        .agg(*(expr(f"bool_or(role = '{role}') AS {role}") for role in _CAREER_ROLES))
        .join(_select_ratings(movies), "film_work_id")
        .groupBy(expr("person_id AS id"))
        .agg(
            expr("count(*) AS movies"),
            *(expr(f"count_if({role}) AS as_{role}") for role in _CAREER_ROLES),
            expr("avg(rating) AS avg_rating"),
            expr(f"({top_rated_sql}).film_work_id AS best_id"),
        )
    )
    return (
        filter_with_modified_time(catalogue.person)
        .join(summaries, "id", "left")
        .join(
            movies.selectExpr("id AS best_id", "title AS best_title"), "best_id", "left"
        )
        .fillna(0, count_cols)
        .select("id", "full_name", *count_cols, "avg_rating", "best_id", "best_title")
    )


def find_repeated_collaborations(catalogue: Catalogue) -> DataFrame:
    """Return the film count and mean rating of director-actor pairs with two or more shared films.

    Every such pair shares a film other than the director's film with the largest cast. Candidate
    pairs are therefore generated from the other films only, then looked up in the largest one.
    This keeps the cost of a film with very many directors and actors linear in its credits.
    """
    credits = materialize(
        real_credits(catalogue).filter("role IN ('director', 'actor')")
    )
    directors, actors = (
        credits.filter(f"role = '{role}'").selectExpr(
            "film_work_id", f"person_id AS {role}_id"
        )
        for role in ("director", "actor")
    )
    cast_sizes = actors.groupBy("film_work_id").agg(expr("count(*) AS cast_size"))
    films = materialize(
        cast_sizes.join(_select_ratings(catalogue.film_work), "film_work_id")
    )
    director_films = directors.join(films, "film_work_id")
    largest_cast_film = expr("max(struct(cast_size, film_work_id, rating)) AS largest")
    pairs = (
        director_films.join(
            materialize(director_films.groupBy("director_id").agg(largest_cast_film)),
            "director_id",
        )
        .filter("film_work_id != largest.film_work_id")
        .join(actors, "film_work_id")
        .filter("director_id != actor_id")
        .withColumn("last", col("largest.rating"))
        .groupBy("director_id", "actor_id", "largest.film_work_id", "last")
        .agg(
            expr("count(*) AS films"),
            expr("count(rating) AS rated"),
            expr("coalesce(sum(rating), 0) AS total"),
        )
    )
    return (
        pairs.join(actors.selectExpr("*", "true AS in_largest"), actors.columns, "left")
        .withColumn("last", expr("if(in_largest, last, NULL)"))
        .selectExpr(
            "director_id",
            "actor_id",
            "films + int(in_largest IS TRUE) AS films",
            "try_divide(total + coalesce(last, 0), rated + int(last IS NOT NULL)) AS avg_rating",
        )
        .filter("films >= 2")
    )
