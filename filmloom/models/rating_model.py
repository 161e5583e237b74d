"""Predict film ratings with target encoding and linear regression.

Each feature, such as a genre, person or term, is encoded as an *effect*: the mean deviation of its
films' ratings from the global mean, shrunk towards zero for rare features. A film's effects are
averaged per feature kind, and those averages are the regression inputs. The effects are kept in a
DataFrame, so the number of people and terms is not limited by one machine.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, greatest, least, lit

from filmloom.frames import create_literal_frame
from filmloom.functions.values import HIGHEST_RATING, LOWEST_RATING
from filmloom.schemas import DOUBLE, LONG, TEXT, record
from filmloom.scratch import materialize

# Smoothing strength per feature kind, as a pseudo-count of films rated at the global mean.
SHRINKAGE = {"genre": 5, "director": 5, "person": 10, "term": 20}

_RIDGE = 1e-3
_FEATURE_KEY = ["kind", "feature"]
_EFFECTS_SCHEMA = record(kind=TEXT, feature=TEXT, films=LONG, total=DOUBLE)
_WEIGHTS_SCHEMA = record(**dict.fromkeys([*SHRINKAGE, "intercept"], DOUBLE))


def _add_mean_effects(films: DataFrame, features: DataFrame) -> DataFrame:
    """Add a mean effect column per kind, using the ``films`` and ``total`` of each feature."""
    mean_effects = features.groupBy("id").agg(
        *(
            expr(
                f"avg(total / (films + {shrinkage})) FILTER (WHERE kind = '{kind}') AS {kind}"
            )
            for kind, shrinkage in SHRINKAGE.items()
        )
    )
    return films.join(mean_effects, "id", "left").fillna(0.0, list(SHRINKAGE))


@dataclass(frozen=True)
class RatingModel:
    """Fitted feature effects, with a regression coefficient per kind and an ``intercept``."""

    effects: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(cls, films: DataFrame, features: DataFrame) -> "RatingModel | None":
        """Fit the model on films ``(id, rating)`` and features ``(id, rating, kind, feature)``.

        Return None if there are no rated films.
        """
        global_mean = films.agg(avg("rating")).first()[0]
        if global_mean is None:
            return None
        residual_sql = f"(rating - {global_mean!r}D)"
        aggregates = [expr("count(*) AS films"), expr(f"sum({residual_sql}) AS total")]
        effects = materialize(features.groupBy(_FEATURE_KEY).agg(*aggregates))
        # Exclude each film's own rating, since target leakage would overfit rare features.
        leave_one_out = features.join(
            effects.filter("films > 1"), _FEATURE_KEY
        ).selectExpr(
            "id", "kind", "films - 1 AS films", f"total - {residual_sql} AS total"
        )
        examples = materialize(_add_mean_effects(films, leave_one_out))
        regression = LinearRegression(
            labelCol="rating", solver="normal", regParam=_RIDGE
        ).fit(examples.withColumn("features", array_to_vector(array(*SHRINKAGE))))
        weights = map(float, [*regression.coefficients, regression.intercept])
        return cls(effects, dict(zip(_WEIGHTS_SCHEMA.names, weights)))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.effects.write.parquet(f"{path}/effects")
        names, values = zip(*self.weights.items())
        create_literal_frame(self.effects.sparkSession, names, [values]).write.parquet(
            f"{path}/weights"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a saved model."""
        weights = (
            spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(f"{path}/weights")
            .first()
            .asDict()
        )
        return cls(
            spark.read.schema(_EFFECTS_SCHEMA).parquet(f"{path}/effects"), weights
        )

    def predict(self, films: DataFrame, features: DataFrame) -> DataFrame:
        """Add a ``predicted_rating`` clamped to the valid range, even if no features are known."""
        rating = self.weights["intercept"] + sum(
            self.weights[k] * col(k) for k in SHRINKAGE
        )
        clamped = least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        effects = _add_mean_effects(films, features.join(self.effects, _FEATURE_KEY))
        return effects.select(*films.columns, clamped.alias("predicted_rating"))
