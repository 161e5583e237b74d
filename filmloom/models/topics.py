"""Topic modelling for unlabelled text, based on term co-occurrence.

A single description is too short to infer topics from. Instead, a sparse term co-occurrence matrix
is built in one pass over the corpus, and topics come from its non-negative matrix factorisation
(Yan et al., 2013). Alternating least squares (ALS) computes the factors on the executors, over the
full vocabulary.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import IntegerType

from filmloom.frames import empty_frame
from filmloom.operators.ordering import number_rows, top_per_group
from filmloom.operators.vocabulary import compute_cooccurrences
from filmloom.schemas import DOUBLE, TEXT, record
from filmloom.scratch import materialize, materialize_with_count

# Maximum distance, in words, at which two terms count as co-occurring.
COOCCURRENCE_WINDOW = 5

_PASSES = 12
_CELLS_PER_BLOCK = 2_000_000
_LABEL_TERMS = 4

_MODEL_SCHEMA = record(
    topic_no=IntegerType(), topic_label=TEXT, term=TEXT, weight=DOUBLE
)


def _compute_term_affinities(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the indexed terms and ``(user, item, rating)`` for pairs with above-average lift.

    Any two words of the same language co-occur more often than chance, so each term's mean lift
    is subtracted. Otherwise the strongest topics would be the languages themselves.
    """
    cooccurrences = materialize(compute_cooccurrences(texts, COOCCURRENCE_WINDOW))
    mean_lift = cooccurrences.groupBy("id").agg(
        expr("sum(count * lift) / sum(count) AS usual")
    )
    indexed = number_rows(
        mean_lift.withColumn("all", lit(0)), ["all"], ["id"], "number"
    )
    terms = materialize(
        indexed.selectExpr("id AS term", "int(number) AS number", "usual")
    )
    affinities = (
        cooccurrences.join(terms.toDF("id", "user", "usual_a"), "id")
        .join(terms.toDF("feature", "item", "usual_b"), "feature")
        .selectExpr(
            "user", "item", "count * (lift - (usual_a + usual_b) / 2) AS rating"
        )
        .filter("rating > 0")
    )
    return terms, affinities


def _compute_topic_strengths(
    affinities: DataFrame, num_cells: int, num_topics: int, seed: int
) -> DataFrame:
    """Run ALS and return ``(number, topic_no, strength)`` for each positive term-topic strength."""
    num_blocks = max(
        affinities.sparkSession.sparkContext.defaultParallelism,
        num_cells // _CELLS_PER_BLOCK,
    )
    als_model = ALS(
        rank=num_topics,
        maxIter=_PASSES,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(affinities)
    row_factors = als_model.userFactors
    column_factors = als_model.itemFactors
    products_sql = "zip_with(as_row, as_column, (a, b) -> double(a) * b)"
    return materialize(
        row_factors.toDF("number", "as_row")
        .join(column_factors.toDF("number", "as_column"), "number")
        .selectExpr("number", f"posexplode({products_sql}) AS (topic_no, strength)")
        .filter("strength > 0")
    )


def fit_topics(texts: DataFrame, num_topics: int, seed: int = 0) -> DataFrame:
    """Fit a topic model on rows with an ordered array of ``terms``.

    Return ``(topic_no, topic_label, term, weight)``. Each topic's weights sum to 1, and its label
    lists its highest-weighted terms.
    """
    terms, affinities = _compute_term_affinities(texts)
    affinities, num_cells = materialize_with_count(affinities)
    if not num_cells:
        return empty_frame(texts.sparkSession, _MODEL_SCHEMA)
    strengths = _compute_topic_strengths(affinities, num_cells, num_topics, seed).join(
        terms, "number"
    )
    totals = strengths.groupBy("topic_no").agg(expr("sum(strength) AS total"))
    order_by = [desc("strength"), "term"]
    label_sql = "array_join(sort_array(collect_list(struct(rank, term))).term, ', ') AS topic_label"
    top_terms = top_per_group(strengths, ["topic_no"], order_by, _LABEL_TERMS, "rank")
    topics = materialize(
        top_terms.groupBy("topic_no").agg(expr(label_sql)).join(totals, "topic_no")
    )
    model = strengths.join(topics, "topic_no").withColumn(
        "weight", expr("strength / total")
    )
    return model.select(_MODEL_SCHEMA.names)


def tag_topics(model: DataFrame, texts: DataFrame, min_share: float) -> DataFrame:
    """Tag each text with its dominant topic and any others that reach ``min_share``.

    Return ``(id, topic_no, topic_label, share)``. A text with no in-vocabulary terms gets one row
    with nulls.
    """
    tags = (
        texts.selectExpr("id", "explode(terms) AS term")
        .join(model, "term")
        .groupBy("id", "topic_no")
        .agg(expr("sum(weight) AS score"))
        .selectExpr(
            "id",
            "topic_no",
            "score / sum(score) OVER (PARTITION BY id) AS share",
            "score = max(score) OVER (PARTITION BY id) AS is_main",
        )
        .filter(f"is_main OR share >= {min_share}")
        .join(model.select("topic_no", "topic_label").distinct(), "topic_no")
    )
    return texts.join(tags, "id", "left").select(
        "id", "topic_no", "topic_label", "share"
    )
