"""Tests that the models outperform their baselines on held-out films without label leakage."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from filmloom.plans.learning import description_topics, predict_genres, predict_rating
from filmloom.schemas import TABLE_SCHEMAS
from tests.small_catalogue import T1
from tests.support import by_id, rows, table, values, write_tables


def _is_held_out(key: str | None) -> bool:
    return (key or "").endswith(("0", "1", "2"))


def _is_rated(film: dict) -> bool:
    return film["rating"] is not None and 0 <= film["rating"] <= 10


def test_genre_accuracy_beats_majority_class_baseline(spark, medium_dir):
    films, genres = (
        {row["id"] for row in table(medium_dir, t)} for t in ("film_work", "genre")
    )
    labels = defaultdict(set)
    for link in table(medium_dir, "genre_film_work"):
        if link["film_work_id"] in films and link["genre_id"] in genres:
            labels[link["film_work_id"]].add(link["genre_id"])
    held_out = set(filter(_is_held_out, labels))
    train_counts = Counter(
        label for key in labels.keys() - held_out for label in labels[key]
    )

    predictions = by_id(predict_genres(spark, medium_dir))
    assert predictions.keys() == held_out | (films - labels.keys())
    assert all(row["held_out"] == (key in held_out) for key, row in predictions.items())
    assert {row["genre_id"] for row in predictions.values()} <= train_counts.keys()
    baseline = fmean(
        max(train_counts, key=train_counts.get) in labels[key] for key in held_out
    )
    accuracy = fmean(predictions[key]["genre_id"] in labels[key] for key in held_out)
    assert accuracy >= baseline + 0.2


def test_rating_rmse_beats_mean_baseline(spark, medium_dir):
    films = table(medium_dir, "film_work")
    ratings = {film["id"]: film["rating"] for film in films if _is_rated(film)}
    held_out = set(filter(_is_held_out, ratings))
    train_mean = fmean(ratings[key] for key in ratings.keys() - held_out)

    predictions = by_id(predict_rating(spark, medium_dir))
    assert predictions.keys() == held_out | {
        film["id"] for film in films if not _is_rated(film)
    }
    assert all(row["held_out"] == (key in held_out) for key, row in predictions.items())
    assert all(0 <= row["predicted_rating"] <= 10 for row in predictions.values())
    baseline = fmean((ratings[key] - train_mean) ** 2 for key in held_out) ** 0.5
    rmse = (
        fmean(
            (ratings[key] - predictions[key]["predicted_rating"]) ** 2
            for key in held_out
        )
        ** 0.5
    )
    assert rmse <= 0.95 * baseline


@pytest.mark.parametrize("job", [predict_genres, predict_rating])
def test_held_out_labels_do_not_affect_predictions(spark, odd_dir, tmp_path, job):
    tables = {name: table(odd_dir, name) for name in TABLE_SCHEMAS}
    genres = {row["id"] for row in tables["genre"]}
    for film in tables["film_work"]:
        if job is predict_rating and _is_held_out(film["id"]) and _is_rated(film):
            film["rating"] = 0.0
    for link in tables["genre_film_work"]:
        is_held_out_label = (
            _is_held_out(link["film_work_id"]) and link["genre_id"] in genres
        )
        if job is predict_genres and is_held_out_label:
            link["genre_id"] = "odd-x"
    predictions = values(job(spark, write_tables(tmp_path, **tables)))
    assert predictions == [pytest.approx(row) for row in values(job(spark, odd_dir))]


@pytest.mark.parametrize(
    ("job", "answer"), [(predict_genres, "g"), (predict_rating, 6.0)]
)
def test_films_without_any_features(spark, tmp_path, job, answer):
    tables = {
        "genre": [("g", None, None)],
        "genre_film_work": [("f0", "g"), ("f7", "g")],
    }
    films_to_score = [("f0", None, None, 2.0, None), ("f8", None, None, None, None)]
    no_train_dir = write_tables(
        tmp_path / "untrained", film_work=films_to_score, **tables
    )
    assert values(job(spark, no_train_dir)) == [("f0", True, None), ("f8", False, None)]
    train_dir = write_tables(
        tmp_path, film_work=[*films_to_score, ("f7", None, None, 6.0, None)], **tables
    )
    assert values(job(spark, train_dir)) == [
        ("f0", True, answer),
        ("f8", False, answer),
    ]


def test_topic_model_recovers_synthetic_topics(spark, tmp_path):
    rng = random.Random(0)
    vocabularies = [
        "sheriff saloon ranch outlaw gold",
        "rocket planet orbit robot laser",
        "ведьм лес клад зам",
    ]
    films = [
        (
            f"{topic}-{n}",
            None,
            " ".join(["film", *rng.choices(words.split(), k=8)]),
            None,
            T1,
        )
        for topic, words in enumerate(vocabularies)
        for n in range(60)
    ]
    edge_cases = [
        ("empty", None, None, None, T1),
        ("undated", None, "gold", None, None),
    ]
    input_dir = write_tables(tmp_path, film_work=films + edge_cases)
    assignments = rows(description_topics(spark, input_dir, topics=3, min_share=0.5))
    assert sorted(row["id"] for row in assignments) == sorted(film[0] for film in films)
    actual = {
        (int(row["id"][0]), row["topic_no"], row["topic_label"]) for row in assignments
    }
    assert (
        len(actual) == len({topic_no for _, topic_no, _ in actual}) == len(vocabularies)
    )
    assert all(
        label.split(", ")[0] in vocabularies[topic] for topic, _, label in actual
    )


def test_topic_model_recovers_topic_with_rare_terms(spark, tmp_path):
    rng = random.Random(1)
    # The 2,100 common terms occur 40 times each, so all rank above the rare ones.
    topic_specs = {"common": (2_100, 40), "rare": (60, 30)}
    films = []
    for topic, (vocab_size, frequency) in topic_specs.items():
        terms = [f"{topic}{n}" for n in range(vocab_size)] * frequency
        rng.shuffle(terms)
        films += [
            (f"{topic}-{start}", None, " ".join(terms[start : start + 6]), None, T1)
            for start in range(0, len(terms), 6)
        ]
    assignments = rows(
        description_topics(spark, write_tables(tmp_path, film_work=films), topics=2)
    )
    assert len(assignments) == len(films)
    assert all(row["topic_label"][:4] == row["id"][:4] for row in assignments)
