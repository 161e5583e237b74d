"""Jobs that train models on the catalogue to predict missing attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, explode, expr, isnotnull, lit

from filmloom.catalogue import Catalogue, filter_with_modified_time
from filmloom.functions.analysis import Analyzer
from filmloom.functions.values import valid_rating_or_null
from filmloom.keys import filter_by_keys
from filmloom.models.naive_bayes import NaiveBayes
from filmloom.models.rating_model import RatingModel
from filmloom.models.topics import fit_topics, tag_topics
from filmloom.operators.credits import exclude_placeholder_people
from filmloom.operators.documents import film_genres, build_film_lists
from filmloom.packed_keys import pack_keys, unpack_keys
from filmloom.plans import job
from filmloom.scratch import materialize, scratch_folder, write_table
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table

# Holdout set: films excluded from training so they can be used to evaluate predictions.
_IS_HELD_OUT = "right(id, 1) IN ('0', '1', '2')"


def _distinct_terms() -> Column:
    """Return a film's distinct terms. Stop words are kept, as the models learn to ignore them."""
    return Analyzer().term_counts(concat_ws(" ", "title", "description"))["term"]


@job
def predict_genres(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on titles and descriptions, then predict a genre for unlabelled and held-out films."""
    catalogue = read_catalogue(spark, data_dir)
    target = target or scratch_folder(spark, "model")
    terms = _distinct_terms().alias("terms")
    genres = build_film_lists(catalogue, ["genre"])
    films_with_genres = read_table(spark, data_dir, "film_work").join(
        genres, "id", "left"
    )
    films = materialize(
        films_with_genres.select("id", expr("genre.id AS labels"), terms)
    )
    is_training = expr(f"labels IS NOT NULL AND NOT {_IS_HELD_OUT}")
    NaiveBayes.fit(films.filter(is_training)).save(target)
    predictions = NaiveBayes.load(spark, target).predict(films.filter(~is_training))
    return predictions.selectExpr(
        "id", "labels IS NOT NULL AS held_out", "label AS genre_id"
    )


def _build_rating_features(catalogue: Catalogue, films: DataFrame) -> DataFrame:
    """Return ``(id, rating, kind, feature)`` for each film's distinct genres, people and terms.

    The film id repeats on every feature row, so both ``films`` and the result use packed ids.
    """
    genres = film_genres(catalogue).selectExpr(
        "film_work_id AS id", "kind", "id AS feature"
    )
    people = filter_by_keys(
        catalogue.person_film_work, "person_id", exclude_placeholder_people(catalogue)
    ).selectExpr(
        "film_work_id", "if(role = 'director', 'director', 'person')", "person_id"
    )
    entity_features = films.select("id", "rating").join(
        pack_keys(genres.union(people)).distinct(), "id"
    )
    text_features = films.select(
        "id", "rating", lit("term"), explode(_distinct_terms())
    )
    return entity_features.union(text_features)


@job
def predict_rating(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on genres, people and text, then predict ratings for unrated and held-out films."""
    catalogue = read_catalogue(spark, data_dir)
    target = target or scratch_folder(spark, "model")
    # Mask held-out ratings so that only training films have a rating.
    films = (
        read_table(spark, data_dir, "film_work")
        .withColumn("rating", valid_rating_or_null("rating"))
        .withColumn("held_out", expr(f"rating IS NOT NULL AND {_IS_HELD_OUT}"))
        .withColumn("rating", expr("if(held_out, NULL, rating)"))
        .transform(pack_keys)
    )
    features = materialize(_build_rating_features(catalogue, films))
    is_training = isnotnull("rating")
    model = RatingModel.fit(
        films.filter(is_training).select("id", "rating"), features.filter(is_training)
    )
    films_to_score = films.filter(~is_training).select("id", "held_out")
    if model is None:
        return unpack_keys(films_to_score).selectExpr(
            "*", "double(NULL) AS predicted_rating"
        )
    model.save(target)
    return unpack_keys(
        RatingModel.load(spark, target).predict(
            films_to_score, features.filter(~is_training)
        )
    )


@job
def description_topics(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    topics: int = 40,
    min_share: float = 0.2,
) -> DataFrame:
    """Fit a topic model on descriptions and tag each movie with its topics as an extra facet."""
    movies = filter_with_modified_time(read_table(spark, data_dir, "film_work"))
    terms = read_analyzer(spark, data_dir).terms("description")
    corpus = materialize(movies.select("id", terms.alias("terms"))).filter(
        "size(terms) > 0"
    )
    model = write_table(
        fit_topics(corpus, topics), target or scratch_folder(spark, "model")
    )
    return tag_topics(model, corpus, min_share)
