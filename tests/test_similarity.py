"""Tests comparing set similarity joins and nearest-neighbour search with brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from filmloom.operators import neighbours
from filmloom.operators.neighbours import (
    QualityNotReachedError,
    SearchWidth,
    find_nearest_neighbours,
)
from filmloom.operators.set_similarity import find_similar_rows, find_similar_sets
from filmloom.operators.vocabulary import build_context_vectors
from filmloom.plans.similarity import related_terms, similar_movies
from tests.small_catalogue import T1
from tests.support import frame, run_reference_sql, values, write_tables


def _random_sets(seed: int) -> dict[int, set[int]]:
    """Generate random variations of a few base sets. Every generated set contains item 0."""
    rng = random.Random(seed)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 25))) for _ in range(15)]
    mutations = (set(rng.sample(range(70), rng.randint(0, 5))) for _ in range(200))
    return {
        key: rng.choice(base_sets) ^ mutation | {0}
        for key, mutation in enumerate(mutations)
    }


def _reference_similar_pairs(sets, threshold):
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if intersection_size / union_size >= threshold:
            yield a, b, intersection_size, intersection_size / union_size


@pytest.mark.parametrize(("threshold", "min_shared"), [(0.5, 3), (0.8, 1)])
def test_finds_all_similar_set_pairs(spark, threshold, min_shared):
    sets = _random_sets(1)
    members_df = frame(
        spark, "set int, item int", [(key, item) for key in sets for item in sets[key]]
    )
    sizes_df = frame(
        spark, "set int, size int", [(key, len(sets[key])) for key in sets]
    )
    expected = [
        pair
        for pair in _reference_similar_pairs(sets, threshold)
        if pair[2] >= min_shared
    ]
    assert (
        values(find_similar_sets(members_df, sizes_df, threshold, min_shared))
        == expected
    )


def test_duplicate_sets_are_paired_across_blocks(spark):
    sets = _random_sets(2)
    sets |= {1_000 + i: sets[0] for i in range(100)}
    items_df = frame(
        spark, "id int, items array<int>", [(key, [*sets[key]] * 2) for key in sets]
    )
    expected = [
        (a, b, jaccard) for a, b, _, jaccard in _reference_similar_pairs(sets, 0.7)
    ]
    assert values(find_similar_rows(items_df, 0.7, copy_block=9)) == expected


def _reference_cosines(data_dir):
    def get_description_rows(query_name):
        return [
            row
            for row in run_reference_sql(data_dir, query_name)
            if row["field"] == "description"
        ]

    terms = {
        row["term"]: (n, row["idf"])
        for n, row in enumerate(get_description_rows("corpus_term_stats"))
    }
    vectors = defaultdict(lambda: np.zeros(len(terms)))
    for row in get_description_rows("postings"):
        column, idf = terms[row["term"]]
        vectors[row["id"]][column] = row["tf"] * idf
    matrix = np.array([vector / np.linalg.norm(vector) for vector in vectors.values()])
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    return {movie_id: i for i, movie_id in enumerate(vectors)}, cosines


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_similar_movies_have_exact_scores_and_are_near_optimal(spark, request, folder):
    folder = request.getfixturevalue(folder)
    row_index, cosines = _reference_cosines(folder)
    rankings = defaultdict(list)
    columns = ["id", "similar_rank", "similar_id", "similarity"]
    for movie_id, rank, similar_id, similarity in values(
        similar_movies(spark, folder), *columns
    ):
        assert (
            0
            < similarity
            == pytest.approx(
                cosines[row_index[movie_id], row_index[similar_id]], abs=1e-12
            )
        )
        rankings[movie_id].append((-round(similarity, 6), similar_id))
        assert rank == len(rankings[movie_id]) <= 5
    assert all(ranking == sorted(set(ranking)) for ranking in rankings.values())
    total_similarity = -sum(
        similarity for ranking in rankings.values() for similarity, _ in ranking
    )
    assert total_similarity >= 0.95 * np.sort(cosines)[:, -5:].sum()


def test_search_width_increases_until_quality_target_is_met(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 12)) * (rng.random((60, 12)) < 0.5)
    input_rows = [(str(r), str(c), matrix[r, c], 60) for r, c in zip(*matrix.nonzero())]
    weights_df = frame(
        spark, "id string, feature string, weight double, holders int", input_rows
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    optimal_total = np.sort(unit_vectors @ unit_vectors.T)[:, -4:-1].sum()

    def measure_quality(*widths):
        return (
            sum(
                values(
                    find_nearest_neighbours(weights_df, 3, widths=widths), "similarity"
                )
            )
            / optimal_total
        )

    assert measure_quality(SearchWidth(1, 2), SearchWidth(12, 500)) == pytest.approx(1)
    with pytest.raises(QualityNotReachedError):
        measure_quality(SearchWidth(1, 2))


def test_terms_with_same_context_are_related(spark, tmp_path):
    templates = {
        "dusty town {} rides horse": ("sheriff", "marshal"),
        "дальний {} летит": ("зонд", "шаттл"),
    }
    texts = [
        template.format(word) for template, words in templates.items() for word in words
    ] * 3
    films = [
        (str(n), None, text, None, T1) for n, text in enumerate([*texts, None, "x"])
    ]
    data_dir = write_tables(tmp_path, film_work=films)
    related_df = related_terms(spark, data_dir).filter("related_rank = 1")
    nearest = dict(values(related_df, "term", "related_term"))
    assert all((nearest[a], nearest[b]) == (b, a) for a, b in templates.values())


def _reference_context_vectors(texts, window_size):
    pairs = [
        (a, b)
        for text in texts
        for i, a in enumerate(text)
        for b in text[i + 1 :][:window_size]
    ]
    cooccurrences = Counter(
        pair for a, b in pairs if a != b for pair in ((a, b), (b, a))
    )
    totals = Counter(a for a, _ in cooccurrences.elements())
    return {
        (a, b): math.log(1 + count) * pmi**2
        for (a, b), count in cooccurrences.items()
        if (pmi := math.log(count * totals.total() / (totals[a] * totals[b]))) > 0
    }


def test_context_vectors_are_weighted_by_frequency_and_pmi(spark):
    rng = random.Random(3)
    texts = [rng.choices("aabcdefgя", k=rng.randrange(9)) for _ in range(40)]
    terms_df = frame(spark, "terms array<string>", [(text,) for text in [*texts, None]])
    actual = values(build_context_vectors(terms_df, reach=2), "id", "feature", "weight")
    assert {(a, b): weight for a, b, weight in actual} == pytest.approx(
        _reference_context_vectors(texts, 2)
    )


def test_related_terms_are_scored_on_full_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "_FEATURES_AT_ONCE", 64)
    rng = random.Random(4)
    texts = [[first, *rng.choices(range(300), k=11)] for first in range(300)]
    matrix = np.zeros((300, 300))
    for cell, weight in _reference_context_vectors(texts, 5).items():
        matrix[cell] = weight
    assert np.median(np.count_nonzero(matrix, axis=1)) > 50
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    films = [
        (str(n), None, " ".join(map(str, text)), None, T1)
        for n, text in enumerate(texts)
    ]
    related_df = related_terms(spark, write_tables(tmp_path, film_work=films))
    actual = values(related_df, "term", "related_term", "similarity")
    assert len(actual) == 3_000
    assert all(
        cosine == pytest.approx(unit_vectors[int(a)] @ unit_vectors[int(b)])
        for a, b, cosine in actual
    )


def test_related_terms_match_exact_nearest_neighbours(spark, tmp_path):
    rng = random.Random(5)
    texts = [[first, *rng.choices(range(900), k=11)] for first in range(900)]
    matrix = np.zeros((900, 900))
    for cell, weight in _reference_context_vectors(texts, 5).items():
        matrix[cell] = weight
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = set()
    for a, cosines in enumerate((unit_vectors @ unit_vectors.T).round(6).tolist()):
        ranked = sorted((-cosine, str(b)) for b, cosine in enumerate(cosines) if b != a)
        expected |= {(str(a), b, rank) for rank, (_, b) in enumerate(ranked[:10], 1)}
    films = [
        (str(n), None, " ".join(map(str, text)), None, T1)
        for n, text in enumerate(texts)
    ]
    related_df = related_terms(spark, write_tables(tmp_path, film_work=films))
    assert values(related_df, "term", "related_term", "related_rank") == sorted(
        expected
    )


def test_exact_neighbours_break_ties_by_id_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_VECTORS", 10)
    schema = "id string, feature string, weight double, holders int"
    ids = sorted(f"{letter}{number}" for letter in "aя😀" for number in range(20))
    input_rows = [
        ("alone", "own", 1.0, 1),
        *((key, "shared", 2.0, len(ids)) for key in ids),
    ]

    def collect_neighbours(rows):
        neighbours_df = neighbours.find_exact_neighbours(frame(spark, schema, rows), 3)
        return values(neighbours_df, "id", "rank", "neighbour")

    assert collect_neighbours(input_rows) == [
        (a, *ranked)
        for a in ids
        for ranked in enumerate([b for b in ids if b != a][:3], 1)
    ]
    assert collect_neighbours(input_rows[:2]) == collect_neighbours([]) == []


def test_approximate_neighbours_are_scored_on_full_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_FEATURES_AT_ONCE", 4)
    input_rows = [
        (key, str(feature), 1.0 + feature, 2) for key in "ab" for feature in range(10)
    ]
    weights_df = frame(
        spark, "id string, feature string, weight double, holders int", input_rows
    )
    assert values(
        find_nearest_neighbours(weights_df, 1), "similarity"
    ) == pytest.approx([1, 1])
