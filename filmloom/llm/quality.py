"""A quality classifier learned by co-training (Blum and Mitchell, 1998).

One classifier sees a document's content and another its metadata. In each round both score all
unlabelled documents, and each hands those it is surest of to the other as examples. At the end a
third model weighs their calibrated opinions, so a view that knows little counts for little.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, exp, lit, size, struct

from filmloom.llm.corpus import filter_with_doc_id, sample_labels
from filmloom.llm.quality_views import content_view, metadata_view
from filmloom.operators.ordering import top_per_group
from filmloom.scratch import materialize

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
# One labelled document in so many does not train the views, but calibrates and combines them.
_CALIBRATION_STRIDE = 3
_NEWTON_STEPS = 50
# At most this many tasks merge the shortlists of all others, which bounds the final ranking.
_MERGING_TASKS = 128


@dataclass(frozen=True)
class CoTrainingConfig:
    """The settings of a fit, which sees ``max_examples`` true labels at most.

    In each round a view hands over ``labels_per_round`` more documents, in the proportions of the
    true labels. It must give their class a probability of ``confidence``, and the other view must
    not be as sure of the opposite. Together they weigh at most ``pseudo_weight`` times the true
    labels.
    """

    max_examples: int = 20_000
    rounds: int = 3
    labels_per_round: int = 1000
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    penalty: float = 0.1


class LogisticModel(NamedTuple):
    """A logistic regression."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        penalty: float,
        importance: np.ndarray | float = 1.0,
    ) -> Self:
        """Fit by Newton's method. The penalty keeps the result finite for any input, or none."""
        centre = features.sum(axis=0) / max(len(features), 1)
        design = np.column_stack([features - centre, np.ones(len(features))])
        found = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            chance = (1 + np.tanh(design @ found / 2)) / 2
            slope = design.T @ (importance * (chance - labels)) + penalty * found
            curvature = (design.T * (importance * chance * (1 - chance))) @ design
            step = np.linalg.solve(curvature + penalty * np.eye(len(found)), slope)
            found -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(found[:-1], float(found[-1] - centre @ found[:-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row of a matrix. Equal rows get equal values."""
        return (features * self.weights).sum(axis=1) + self.bias

    def column(self, features: Column) -> Column:
        """The log-odds of label 1 for a column of arrays."""
        terms = [
            features[number] * weight
            for number, weight in enumerate(self.weights.tolist())
        ]
        return sum(terms, lit(self.bias))


class QualityModel(NamedTuple):
    """Each view's calibrated classifier, their combination, and how many examples each taught."""

    views: Mapping[str, LogisticModel]
    combined: LogisticModel
    taught: Mapping[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """``(doc_id, score, content_score, metadata_score)``: probabilities of good quality."""
        opinions = views.select(
            "doc_id",
            *(
                model.column(col(name)).alias(name)
                for name, model in self.views.items()
            ),
        )
        log_odds = {"score": self.combined.column(array(*self.views))}
        log_odds |= {f"{name}_score": col(name) for name in self.views}
        return opinions.select(
            "doc_id",
            *((1 / (1 + exp(-value))).alias(name) for name, value in log_odds.items()),
        )


def build_document_views(
    docs: DataFrame, content: Column | None = None, metadata: Column | None = None
) -> DataFrame:
    """The stored table ``(doc_id, content, metadata)``, which spares rereading the texts."""
    content = content_view() if content is None else content
    metadata = metadata_view() if metadata is None else metadata
    return materialize(
        filter_with_doc_id(docs).select(
            "doc_id", content.alias("content"), metadata.alias("metadata")
        )
    )


def _to_matrix(view: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(view).to_numpy().astype(float).reshape(len(view), width)


class _ViewTrainer:
    """One view's true examples, from which it is refitted with new pseudo-labels in every round."""

    def __init__(
        self, name: str, width: int, examples: pa.Table, settings: CoTrainingConfig
    ):
        self._name = name
        self._width = width
        self._settings = settings
        calibrates = examples["draw"].to_numpy() % _CALIBRATION_STRIDE == 1
        self._training = examples.filter(~calibrates)
        self._calibration = examples.filter(calibrates)
        self.calibration_labels = self._calibration["label"].to_numpy()

    def calibration_opinions(self, model: LogisticModel) -> np.ndarray:
        return model.log_odds(_to_matrix(self._calibration[self._name], self._width))

    def fit(self, lessons: pa.Table) -> LogisticModel:
        """Fit on true and handed-over labels, then rescale on unseen true ones (Platt, 1999)."""
        weight = min(
            self._settings.pseudo_weight * len(self._training) / max(len(lessons), 1), 1
        )
        parts = (self._training, lessons)
        model = LogisticModel.fit(
            np.vstack([_to_matrix(part[self._name], self._width) for part in parts]),
            np.concatenate([part["label"].to_numpy() for part in parts]),
            self._settings.penalty,
            np.repeat([1.0, weight], [len(part) for part in parts]),
        )
        scale = LogisticModel.fit(
            self.calibration_opinions(model)[:, None],
            self.calibration_labels,
            self._settings.penalty,
        )
        return LogisticModel(
            model.weights * scale.weights[0],
            float(model.bias * scale.weights[0] + scale.bias),
        )


def _propose_labels(
    batches: Iterable[pa.RecordBatch],
    models: Mapping[str, LogisticModel],
    confidence: float,
) -> Iterator[pa.RecordBatch]:
    """Each document once for every view that is sure of it and that the other does not oppose."""
    sure = math.log(confidence / (1 - confidence))
    for batch in batches:
        odds = {
            name: model.log_odds(_to_matrix(batch[name], len(model.weights)))
            for name, model in models.items()
        }
        for teacher, pupil in _OTHER_VIEW.items():
            labels = (odds[teacher] > 0).astype(np.int32)
            own, other = (odds[name] * (2 * labels - 1) for name in (teacher, pupil))
            yield (
                batch.append_column("teacher", pa.repeat(teacher, len(batch)))
                .append_column("label", pa.array(labels))
                .append_column("certainty", pa.array(own))
                .filter((own >= sure) & (other > -sure))
            )


def _select_top_proposals(
    proposals: Iterable[pa.RecordBatch], quotas: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """A task's surest proposals. Only these and one batch are held at a time."""
    kept = []
    for batch in filter(len, proposals):
        rows = pa.concat_batches([*kept, batch])
        order = np.lexsort([rows["doc_id"].to_numpy(), -rows["certainty"].to_numpy()])
        teachers = rows["teacher"].dictionary_encode().indices.to_numpy()[order]
        labels = rows["label"].to_numpy()[order]
        chosen = [
            order[(teachers == teacher) & (labels == label)][:quota]
            for teacher in range(len(_OTHER_VIEW))
            for label, quota in enumerate(quotas)
        ]
        kept = [rows.take(np.concatenate(chosen))]
    yield from kept


def select_pseudo_labels(
    pool: DataFrame,
    models: Mapping[str, LogisticModel],
    quotas: Sequence[int],
    confidence: float,
) -> DataFrame:
    """For each ``teacher`` and ``label``, the ``quotas[label]`` rows that the view is surest of.

    One scan scores both views. Each task passes on only a shortlist, and these are merged in two
    steps, so the last one gets a bounded number of rows from a pool of any size. The choice is
    exact, and ties go to the smaller id.
    """
    schema = pool.selectExpr(
        "*", "'' AS teacher", "0 AS label", "0D AS certainty"
    ).schema
    shortlist = partial(_select_top_proposals, quotas=quotas)
    merged = (
        pool.mapInArrow(
            lambda batches: shortlist(_propose_labels(batches, models, confidence)),
            schema,
        )
        .repartition("doc_id")
        .coalesce(_MERGING_TASKS)
        .mapInArrow(shortlist, schema)
    )
    order = [desc("certainty"), "doc_id"]
    ranked = top_per_group(merged, ["teacher", "label"], order, max(quotas), "rank")
    return ranked.filter(col("rank") <= lit(list(quotas))[col("label")]).drop("rank")


def co_train(
    views: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Fit a model on `document_views` and rows ``(doc_id, label)``, in which 1 means good."""
    sample = broadcast(sample_labels(labels, views, settings.max_examples))
    examples = (
        views.join(sample, "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.min(struct(*_OTHER_VIEW)).alias("views"))
        .select("doc_id", "label", "draw", "views.*")
        .toArrow()
        .sort_by("doc_id")
    )
    widths = views.select(*map(size, _OTHER_VIEW)).first() or [0, 0]
    learners = {
        name: _ViewTrainer(name, width, examples, settings)
        for name, width in zip(_OTHER_VIEW, widths)
    }
    models = {name: learner.fit(examples[:0]) for name, learner in learners.items()}

    pool = views.join(sample, "doc_id", "left_anti")
    shares = (np.bincount(examples["label"].to_numpy(), minlength=2) + 1) / (
        len(examples) + 2
    )
    taught = dict.fromkeys(_OTHER_VIEW, 0)
    for done in range(settings.rounds):
        quotas = [
            math.ceil((done + 1) * settings.labels_per_round * share)
            for share in shares
        ]
        surest = select_pseudo_labels(
            pool, models, quotas, settings.confidence
        ).toArrow()
        for teacher, pupil in _OTHER_VIEW.items():
            lessons = surest.filter(pc.field("teacher") == teacher).sort_by("doc_id")
            models[pupil], taught[teacher] = learners[pupil].fit(lessons), len(lessons)

    opinions = np.column_stack(
        [learners[name].calibration_opinions(models[name]) for name in models]
    )
    combined = LogisticModel.fit(
        opinions, learners["content"].calibration_labels, penalty=1.0
    )
    return QualityModel(models, combined, taught)


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Co-train on the documents and score them all; see `QualityModel.score`.

    The documents also need ``source``, ``lang`` and ``n_chars``, any of which may be null. A null
    text is scored as an empty one. Null labels and labels of unknown documents are ignored, an id
    with several rows gives one example, and ties among pseudo-labels go to the smaller id. Without
    labels every score is 0.5, and with one class all scores lean towards it.
    """
    views = build_document_views(docs)
    return co_train(views, labels, settings).score(views)
