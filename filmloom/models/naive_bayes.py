"""Naive Bayes text classifier backed by DataFrames, so the vocabulary can exceed one machine."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import ArrayType

from filmloom.frames import run_concurrently
from filmloom.schemas import DOUBLE, TEXT, record
from filmloom.scratch import materialize

# Dirichlet smoothing: total pseudo-count per label, spread by the corpus-wide term distribution.
SMOOTHING = 2_000

_LABELS_SCHEMA = record(label=TEXT, prior=DOUBLE, unseen=DOUBLE)
_VOTES_SCHEMA = record(term=TEXT, votes=ArrayType(record(label=TEXT, weight=DOUBLE)))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted Naive Bayes classifier.

    A label's score is its log ``prior``, plus ``unseen`` for each in-vocabulary term, plus the
    weights of those terms for that label in ``votes``.
    """

    labels: DataFrame
    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "NaiveBayes":
        """Fit the model on rows with an array of ``labels`` and an array of distinct ``terms``."""
        labelled = examples.selectExpr("explode(labels) AS label", "terms")
        counts = materialize(
            labelled.selectExpr("label", "explode(terms) AS term")
            .groupBy("term", "label")
            .count()
        )
        weight_sql = f"log1p(seen.count / overall * everything / {SMOOTHING}) AS weight"
        return cls(
            labelled.groupBy("label").agg(
                expr("ln(count(*)) AS prior"),
                expr(f"-log1p(sum(size(terms)) / {SMOOTHING}) AS unseen"),
            ),
            counts.groupBy("term")
            .agg(
                expr("sum(count) AS overall"),
                expr("collect_list((label, count)) AS counts"),
            )
            .withColumn("everything", counts.agg(F.sum("count")).scalar())
            .selectExpr(
                "term",
                f"transform(counts, seen -> (seen.label, {weight_sql})) AS votes",
            ),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        tables = {"labels": self.labels, "votes": self.votes}
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(self.labels.sparkSession, writes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a saved model."""
        return cls(
            spark.read.schema(_LABELS_SCHEMA).parquet(f"{path}/labels"),
            spark.read.schema(_VOTES_SCHEMA).parquet(f"{path}/votes"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely ``label`` among those seen with any of the row's ``terms``.

        Rows with no in-vocabulary terms fall back to the most frequent label.
        """
        # Each in-vocabulary term also adds 1 to a null label, whose total is then the term count.
        known_terms_sql = "max(if(label IS NULL, weight, NULL)) OVER (PARTITION BY id)"
        score_sql = "round(prior + known_terms * unseen + weight, 9)"
        predictions = (
            df.selectExpr("id", "explode(terms) AS term")
            .join(self.votes, "term")
            .selectExpr(
                "id", "inline(votes || array((string(NULL) AS label, 1D AS weight)))"
            )
            .groupBy("id", "label")
            .agg(expr("sum(weight) AS weight"))
            .selectExpr("*", f"{known_terms_sql} AS known_terms")
            .join(self.labels, "label")
            .groupBy("id")
            .agg(expr(f"min_by(label, (-{score_sql}, label)) AS label"))
        )
        majority_label = self.labels.selectExpr(
            "min_by(label, (-prior, label))"
        ).scalar()
        labelled = df.join(predictions, "id", "left")
        return labelled.withColumn("label", coalesce("label", majority_label))
