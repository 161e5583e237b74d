import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given, strategies

from filmloom.llm import queries
from filmloom.llm.repetition import (
    RepetitionLimits,
    evaluate_repetition,
    build_suffix_array,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import by_id, table, values

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def reference_longest_repeat(text):
    words = split_words(text)
    suffixes = sorted(words[start:] for start in range(len(words)))
    longest = max((len(commonprefix(pair)) for pair in pairwise(suffixes)), default=0)
    return longest if longest >= 5 else 0


def distinct_words(prefix, count):
    return " ".join(f"{prefix}{index:03}" for index in range(count))


@given(strategies.lists(strategies.integers(1, 3), max_size=70))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert lcp.tolist() == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairwise(suffix_array)
    ]


def test_metrics_match_reference_on_repetitive_and_edge_case_texts(scattered):
    rng = random.Random(4)
    parts = ["a ", "b ", "é# ", "a\n", "\n", " \n", "<b>\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(80)]
    input_rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0])]
    result_df = evaluate_repetition(
        documents(scattered, [*input_rows, (None, "no id")])
    )
    assert values(result_df, *BASE_COLUMNS, "longest_repeat") == sorted(
        (*reference_metrics(doc_id, text), reference_longest_repeat(text))
        for doc_id, text in input_rows
    )


def test_thresholds_are_inclusive(spark):
    def repeat_around_filler(phrase, n_filler_words):
        return f"{phrase} {distinct_words('w', n_filler_words)} {phrase}"

    texts = [
        repeat_around_filler(distinct_words("r", 5), 40),
        repeat_around_filler(distinct_words("r", 5), 39),
        repeat_around_filler(distinct_words("long", 5), 40),
        repeat_around_filler(distinct_words("r", 6), 500),
        repeat_around_filler(distinct_words("r", 7), 500),
        distinct_words("w", 10),
        distinct_words("w", 9),
    ]
    limits = RepetitionLimits(max_longest_repeat=6)
    rows_by_id = by_id(
        evaluate_repetition(documents(spark, enumerate(texts)), limits), "doc_id"
    )
    assert [n for n in range(7) if rows_by_id[n]["base_failed"]] == [1, 6]
    assert [n for n in range(7) if rows_by_id[n]["kept"]] == [0, 3, 5]
    assert rows_by_id[0]["repeat_spans"] == [
        {"start": 0, "end": 5},
        {"start": 45, "end": 50},
    ]


def test_handles_empty_input_and_null_text(spark):
    assert values(evaluate_repetition(documents(spark, []))) == []
    assert values(
        evaluate_repetition(documents(spark, [(1, None)])), "n_words", "kept"
    ) == [(0, False)]


def test_repetition_query_matches_reference(spark, medium_dir):
    expected = [
        reference_metrics(row["doc_id"], row["text"])
        for row in table(medium_dir, "documents")
    ]
    assert values(
        queries.repetition_verdicts(spark, medium_dir), *BASE_COLUMNS
    ) == sorted(expected)
