"""Tests comparing edit distances and fuzzy joins with brute-force results."""

import random
from itertools import combinations, product

from filmloom.functions.edits import bounded_edit_distance
from filmloom.operators.fuzzy import find_fuzzy_matches, get_fuzzy_expansions
from filmloom.operators.names import find_spelling_variants
from tests.support import frame, values

TERMS_SCHEMA = "index_name string, field string, term string"


def distance(a: str, b: str) -> int:
    cost = {(i, 0): i for i in range(len(a) + 1)} | {
        (0, j): j for j in range(len(b) + 1)
    }
    for i, j in product(range(1, len(a) + 1), range(1, len(b) + 1)):
        candidates = [
            cost[i - 1, j] + 1,
            cost[i, j - 1] + 1,
            cost[i - 1, j - 1] + (a[i - 1] != b[j - 1]),
        ]
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            candidates.append(cost[i - 2, j - 2] + 1)
        cost[i, j] = min(candidates)
    return cost[len(a), len(b)]


def _words(seed: int, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = "aя\U0001f3ac"
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    )
    return sorted(set(words))


def test_bounded_edit_distance_is_exact_up_to_two(spark):
    pairs = list(product(_words(1, 110, 6), repeat=2))
    distances_df = frame(spark, "a string, b string", pairs).withColumn(
        "edits", bounded_edit_distance("a", "b")
    )
    assert values(distances_df) == [
        (a, b, d if (d := distance(a, b)) <= 2 else None) for a, b in pairs
    ]


def test_finds_all_fuzzy_matches(spark):
    query_terms = _words(2, 40, 11)
    index_terms = _words(3, 900, 11)
    term_rows = (
        [("movies", "title", word) for word in words]
        for words in (query_terms, index_terms)
    )
    term_dfs = (frame(spark, TERMS_SCHEMA, rows) for rows in term_rows)
    assert values(find_fuzzy_matches(*term_dfs), "query_term", "term", "edits") == [
        (query, term, edits)
        for query, term in product(query_terms, index_terms)
        if (edits := distance(query, term)) <= (len(query) > 2) + (len(query) > 5)
    ]


def test_fuzzy_term_expands_to_closest_terms(spark):
    query_terms_df = frame(
        spark, f"kind string, {TERMS_SCHEMA}", [("fuzzy", "movies", "title", "lamp")]
    )
    index_terms_df = frame(
        spark,
        TERMS_SCHEMA,
        [("movies", "title", w) for w in ("ramp", "lamp", "amp", "camp")],
    )
    actual = values(
        get_fuzzy_expansions(query_terms_df, index_terms_df, limit=3),
        "term",
        "closeness",
    )
    assert actual == [("amp", 1 - 1 / 3), ("camp", 0.75), ("lamp", 1.0)]


def test_finds_all_spelling_variants(spark):
    names = _words(4, 250, 8)
    variants_df = find_spelling_variants(
        frame(spark, "name string", [(name,) for name in names * 2])
    )
    assert values(variants_df) == [
        (a, b, 2, 2) for a, b in combinations(names, 2) if distance(a, b) == 1
    ]
