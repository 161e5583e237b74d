"""The toxic and low-quality texts in this file are synthetic test data."""

import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from filmloom.llm import queries
from filmloom.llm.boosting import BoostedTrees, IsotonicCalibrator
from filmloom.llm.quality import (
    CoTrainingConfig,
    LogisticModel,
    co_train,
    select_pseudo_labels,
    score_quality,
)
from filmloom.llm.toxicity import fit_toxicity
from filmloom.llm.toxicity_features import extract_terms, toxicity_features
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, random_words
from tests.support import by_id, frame, table, values

EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS, 1000), (1003, EDGE_CASE_TEXTS[3])]
EDGE_CASE_LABELS = [(1000, None), (None, 1), (5000, 1), (1001, 7), (1003, 0), (1003, 0)]


def labels(spark, input_rows):
    return frame(spark, "doc_id long, label int", input_rows)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def held_out_confusion_counts(predictions, data_dir, label_col, prediction_col):
    """Return a function that counts held-out documents with a given ``(label, prediction)``."""
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out = [row for row in table(data_dir, "labels") if is_held_out(row["doc_id"])]
    return [
        (row[label_col], int(predictions[row["doc_id"]][prediction_col]))
        for row in held_out
    ].count


def with_held_out_labels_flipped(source_dir, target_dir):
    shutil.copy(f"{source_dir}/documents.parquet", target_dir)
    flipped = [
        row
        | {
            name: row[name] ^ is_held_out(row["doc_id"])
            for name in ("toxic", "quality")
        }
        for row in table(source_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped), target_dir / "labels.parquet")
    return str(target_dir)


def test_extract_terms_normalises_obfuscated_words(spark):
    docs = documents(spark, [(1, '"1D10T!!" i.d.i.o.t idiooooot, $tup!d Été... 42 --')])
    assert values(docs.select(extract_terms("text").alias("terms")), "terms") == [
        ["idiot", "idiot", "idiot", "stupid", "été", "a", ""]
    ]


def test_toxicity_features_match_hand_computed_values(spark):
    docs = documents(
        spark, [(1, "YOU 1d10t!! a b c d e fools?"), (2, "you"), (3, None)]
    )
    features = toxicity_features("text", [["idiot"], ["fool*"]]).alias("features")
    actual = dict(
        values(
            docs.coalesce(1).sortWithinPartitions("doc_id").select("doc_id", features)
        )
    )
    one_eighth, two_eighths = 1 / 8, 2 / 8
    lexicons = [one_eighth, one_eighth, 1, one_eighth, two_eighths, 2]
    second_person = [one_eighth, one_eighth]
    assert actual[1] == [
        8,
        *lexicons,
        *second_person,
        one_eighth,
        one_eighth,
        one_eighth,
        one_eighth,
        one_eighth,
        0,
        0,
    ]
    assert not any(actual[3])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    true_labels = (features[:, 0] > 0.7) ^ (features[:, 2] > 0.2)
    model = BoostedTrees.fit(features[:2000], true_labels[:2000], count=15, depth=3)
    assert ((model.margins(features[2000:]) > 0) == true_labels[2000:]).mean() > 0.98


def test_calibration_pools_ties_and_inversions():
    calibrator = IsotonicCalibrator.fit(
        np.array([4.0, 1, 2, 2, 3, 3]), np.array([1, 0, 1, 0, 0, 0])
    )
    assert calibrator.probabilities(np.array([0, 1.5, 2, 3, 9])).tolist() == [
        0,
        0.125,
        0.25,
        0.25,
        1,
    ]


def test_toxicity_model_learns_second_person_context_and_out_of_lexicon_stems(
    scattered,
):
    rng = random.Random(12)
    phrase_factories = [
        (1, lambda: "you are trash"),
        (1, lambda: " ".join(f"grawl{suffix}" for suffix in random_words(rng, 2))),
        (0, lambda: f"trash {random_text(rng, 9)} you"),
        *[(0, lambda: "")] * 3,
    ]
    true_labels, input_rows = {}, []
    for doc_id in range(600):
        true_labels[doc_id], make_phrase = phrase_factories[doc_id % 6]
        input_rows.append(
            (
                doc_id,
                f"{random_text(rng, 20)} {make_phrase()} {random_text(rng, rng.randrange(20))}",
            )
        )
    docs = documents(scattered, [*input_rows, *EDGE_CASE_ROWS, (None, "no id")])
    model = fit_toxicity(
        docs,
        labels(scattered, [*true_labels.items()][:420] + EDGE_CASE_LABELS),
        n_trees=5,
    )

    scores = values(model.score(docs), "doc_id", "score")
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    correct = [
        (score >= 0.3) == true_labels[n] for n, score in scores if n in range(420, 600)
    ]
    assert sum(correct) >= 0.98 * len(correct)
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "score") == [
        (n, "extra") for n, score in scores if score < 0.3
    ]


@pytest.mark.parametrize(
    "given, score", [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (9, 0)], 1)]
)
def test_toxicity_score_is_constant_with_fewer_than_two_classes(spark, given, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert (
        values(fit_toxicity(docs, labels(spark, given)).score(docs), "score")
        == [score] * 2
    )


def test_fit_toxicity_handles_empty_and_null_texts(spark):
    docs = documents(spark, [(1, ""), (2, None)])
    model = fit_toxicity(docs, labels(spark, [(1, 1), (2, 0)]), n_trees=2)
    assert values(model.score(docs), "score") == [0.5, 0.5]
    assert values(model.drop_toxic(documents(spark, []))) == []


def test_toxicity_query_is_accurate_on_held_out_documents(spark, large_dir, tmp_path):
    data_dir = with_held_out_labels_flipped(large_dir, tmp_path)
    predictions = by_id(queries.toxicity_scores(spark, data_dir), "doc_id")
    count = held_out_confusion_counts(predictions, large_dir, "toxic", "predicted")
    assert count((1, 1)) >= 9 * count((1, 0)) and count((1, 1)) >= 19 * count((0, 1))


def test_pseudo_labels_match_reference_with_tied_scores(scattered):
    rng, quotas = random.Random(14), [9, 40]
    log_odds = {
        n: (rng.randint(-9, 9), rng.randint(-9, 9)) if n % 3 else (8, 8)
        for n in range(300)
    }
    input_rows = [
        (n, [float(content)], [float(metadata)])
        for n, (content, metadata) in log_odds.items()
    ]
    unlabelled_df = frame(
        scattered,
        "doc_id long, content array<float>, metadata array<float>",
        input_rows,
    )
    models = dict.fromkeys(["content", "metadata"], LogisticModel(np.ones(1), 0.0))

    expected = []
    for view_index, teacher in enumerate(models):
        for label, sign in enumerate((-1, 1)):
            # A probability of 0.9 corresponds to log-odds between 2 and 3.
            candidates = [
                (-sign * pair[view_index], n)
                for n, pair in log_odds.items()
                if sign * pair[view_index] >= 3 and sign * pair[1 - view_index] >= -2
            ]
            expected += [
                (teacher, label, n) for _, n in sorted(candidates)[: quotas[label]]
            ]
    result_df = select_pseudo_labels(
        unlabelled_df.repartition(3), models, quotas, confidence=0.9
    )
    assert values(result_df, "teacher", "label", "doc_id") == sorted(expected)


def test_co_training_generalises_to_unlabelled_content_types(spark):
    # Content types 2 and 3 are unlabelled, but come from the same two sites as types 0 and 1.
    def one_hot(index, size):
        return [float(index == position) for position in range(size)]

    input_rows = [(n, one_hot(n % 4, 4), one_hot(n % 2, 2)) for n in range(400)]
    views_df = frame(
        spark, "doc_id long, content array<float>, metadata array<float>", input_rows
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(200) if n % 4 < 2])

    def train_and_score(rounds):
        model = co_train(views_df, labels_df, CoTrainingConfig(rounds=rounds))
        return (
            dict(values(model.score(views_df), "doc_id", "content_score")),
            model.taught,
        )

    baseline_scores, _ = train_and_score(0)
    co_trained_scores, pseudo_label_counts = train_and_score(2)
    assert baseline_scores[2] == pytest.approx(baseline_scores[3])
    assert (
        co_trained_scores[2] < 0.1
        and co_trained_scores[3] > 0.9
        and min(pseudo_label_counts.values()) > 0
    )


def test_score_quality_handles_edge_case_documents(scattered):
    rng = random.Random(13)
    input_rows = [
        (n, (" " if n % 3 else " | ").join(random_words(rng, 40))) for n in range(120)
    ]
    docs = documents(scattered, [*input_rows, *EDGE_CASE_ROWS, (None, "no id")])
    labels_df = labels(
        scattered, [(n, int(n % 3 > 0)) for n in range(60)] + EDGE_CASE_LABELS
    )
    scores = values(
        score_quality(docs, labels_df, CoTrainingConfig(rounds=1)), "doc_id", "score"
    )
    assert len(scores) == 130 and all(0 <= score <= 1 for _, score in scores)
    assert all((score >= 0.5) == (n % 3 > 0) for n, score in scores[60:120])


def test_score_quality_handles_empty_inputs_and_single_class(spark):
    docs = documents(spark, [(n, "a b") for n in range(9)])
    config = CoTrainingConfig(rounds=1)
    assert values(score_quality(docs.limit(0), labels(spark, [(1, 1)]), config)) == []
    assert values(score_quality(docs, labels(spark, []), config), "score") == [0.5] * 9
    positive_labels_df = labels(spark, [(n, 1) for n in range(6)])
    assert min(values(score_quality(docs, positive_labels_df, config), "score")) > 0.5


def test_quality_query_is_accurate_on_held_out_documents(spark, medium_dir, tmp_path):
    data_dir = with_held_out_labels_flipped(medium_dir, tmp_path)
    predictions = by_id(queries.quality_scores(spark, data_dir), "doc_id")
    count = held_out_confusion_counts(predictions, medium_dir, "quality", "kept")
    assert count((1, 1)) >= 49 * count((1, 0)) and count((0, 0)) >= 9 * count((0, 1))
