"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

No fixed word list covers every language and all slang, so additional lexicons are mined from the
labelled documents. Lexicons, trees and calibration are cross-fitted to avoid label leakage: each
stage is trained on out-of-fold outputs of the previous one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exists,
    explode,
    expr,
    left,
    lit,
    posexplode,
    struct,
    when,
)

from filmloom.frames import union_all
from filmloom.llm.blocks import apply_text_kernel
from filmloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from filmloom.llm.corpus import sample_labels, select_texts
from filmloom.llm.toxicity_features import (
    SEED_LEXICONS,
    Lexicon,
    feature_matrix,
    lexicon_pattern,
    extract_terms,
    toxicity_features,
)
from filmloom.operators.ordering import top_per_group
from filmloom.scratch import materialize

THRESHOLD = 0.3

_FOLDS = 3
_STEM_LENGTHS = range(3, 9)
_MINED_ENTRIES = 1000
# A mined entry must exceed both this fraction of toxic occurrences and this odds ratio.
_MIN_TOXIC_SHARE, _MIN_ODDS_RATIO = 0.3, 8
# Minimum log-likelihood ratio for the entries of each mined lexicon, strictest first.
_EVIDENCE_LEVELS = (150, 60, 25, 12)
_ANY_TERM = "*"


def _count_lexicon_entries(examples: DataFrame, seeds: Sequence[Lexicon]) -> DataFrame:
    """Return ``(entry, left_out, toxic, clean)``: per-class counts of terms matching each entry.

    A term counts once per document. ``left_out`` is the held-out fold; its last value excludes no
    fold. Toxic documents that already match the seed lexicons are skipped, as they only add noise.
    """

    def count_excluding(fold: int, label: int) -> Column:
        return count_if((col("fold") != fold) & (col("label") == label))

    seed_pattern = lexicon_pattern(list(chain.from_iterable(seeds)))
    is_seed_hit = (col("label") == 1) & exists(
        "terms", lambda term: term.rlike(seed_pattern)
    )
    stems = [
        when(F.length("term") >= length, concat(left("term", lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    ]
    counts = [
        struct(
            count_excluding(fold, 1).alias("toxic"),
            count_excluding(fold, 0).alias("clean"),
        )
        for fold in range(_FOLDS + 1)
    ]
    return (
        examples.select(
            "fold", "label", array_distinct(extract_terms("text")).alias("terms")
        )
        .select(
            "fold", "label", explode(when(~is_seed_hit, col("terms"))).alias("term")
        )
        .withColumn("entry", explode(array(lit(_ANY_TERM), "term", *stems)))
        .filter("length(entry) BETWEEN 1 AND 40")
        .groupBy("entry")
        .agg(array(*counts).alias("counts"))
        .filter(f"counts[{_FOLDS}].toxic > 0")
        .select("entry", posexplode("counts").alias("left_out", "count"))
        .select("entry", "left_out", "count.*")
    )


def _mine_lexicons(
    examples: DataFrame, seeds: Sequence[Lexicon]
) -> list[list[Lexicon]]:
    """Mine terms and stems typical of toxic documents, per held-out fold and then on all folds."""
    share_filter = f"toxic > {_MIN_TOXIC_SHARE} * (toxic + clean)"
    counts = materialize(
        _count_lexicon_entries(examples, seeds).filter(
            f"{share_filter} OR entry = '{_ANY_TERM}'"
        )
    )
    prior_odds = [1.0] * (_FOLDS + 1)
    for total in counts.filter(col("entry") == _ANY_TERM).collect():
        prior_odds[total.left_out] = (total.toxic + 1) / (total.clean + 1)
    log_likelihood_ratio = """
        toxic * ln(toxic / (toxic + clean) * (1 + odds) / odds)
        + clean * ln(greatest(clean, 1) / (toxic + clean) * (1 + odds))
    """
    candidates = (
        counts.withColumn("odds", lit(prior_odds)[col("left_out")])
        .filter(f"entry != '{_ANY_TERM}' AND toxic > {_MIN_ODDS_RATIO} * odds * clean")
        .withColumn("evidence", expr(log_likelihood_ratio))
        .filter(f"evidence >= {min(_EVIDENCE_LEVELS)}")
    )
    order_by = [desc("evidence"), "entry"]
    top_rows = top_per_group(
        candidates, ["left_out"], order_by, _MINED_ENTRIES, "rank"
    ).collect()
    return [
        [
            sorted(
                row.entry
                for row in top_rows
                if row.left_out == fold and row.evidence >= cutoff
            )
            for cutoff in _EVIDENCE_LEVELS
        ]
        for fold in range(_FOLDS + 1)
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. If trained on one class, it has no trees and predicts ``constant``."""

    lexicons: Sequence[Lexicon] = ()
    trees: BoostedTrees | None = None
    calibration: IsotonicCalibrator | None = None
    constant: float = 0.0

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = self.trees.margins(feature_matrix(texts, self.lexicons))
        return pa.array(self.calibration.probabilities(margins))

    def probability(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, treating null as an empty string."""
        if self.trees is None:
            return lit(self.constant)
        return apply_text_kernel(self._scores, "double", text)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the toxicity `probability` of each row's ``text``.

        Uses no other input column and requires no shuffle.
        """
        return docs.withColumn(output_col, self.probability())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self.probability() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    seeds: Sequence[Lexicon] = tuple(SEED_LEXICONS.values()),
    n_trees: int = 15,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_examples`` labelled documents.

    ``labels`` has columns ``(doc_id, label)``, where 1 means toxic. Null labels and labels for
    unknown documents are ignored, and rows are deduplicated to one example per id. With no labels
    the model always predicts 0; with a single class it always predicts that class.
    """
    sample = sample_labels(labels, docs, max_examples)
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(constant=float(1 in class_counts))
    # Offset the fold by the label so no training set is empty, even with one example per class.
    sample = sample.withColumn("fold", (col("draw") + col("label")) % _FOLDS)
    texts = select_texts(docs).join(broadcast(sample), "doc_id")
    examples = materialize(top_per_group(texts, ["doc_id"], ["text"], 1, "version"))

    *fold_lexicons, lexicons = (
        [*seeds, *mined] for mined in _mine_lexicons(examples, seeds)
    )
    fold_features = [
        examples.filter(col("fold") == fold).withColumn(
            "row", toxicity_features("text", oof_lexicons)
        )
        for fold, oof_lexicons in enumerate(fold_lexicons)
    ]
    training_data = union_all(fold_features).select("doc_id", "fold", "label", "row")
    training_data = training_data.toArrow().sort_by("doc_id")
    features = np.stack(training_data["row"].to_numpy()).astype(float)
    folds = training_data["fold"].to_numpy()
    targets = training_data["label"].to_numpy()

    oof_margins = np.empty(len(features))
    for fold in range(_FOLDS):
        model = BoostedTrees.fit(
            features[folds != fold], targets[folds != fold], n_trees, depth
        )
        oof_margins[folds == fold] = model.margins(features[folds == fold])
    trees = BoostedTrees.fit(features, targets, n_trees, depth)
    return ToxicityModel(lexicons, trees, IsotonicCalibrator.fit(oof_margins, targets))
