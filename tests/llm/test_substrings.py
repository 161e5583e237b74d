import random
from hashlib import sha256

import pytest

from filmloom.llm import queries
from filmloom.llm.substrings import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import table, values


def reference_removal(input_rows, window_words):
    """Remove repeats by brute force and return ``(doc_id, remaining_words, n_words, n_removed)`` rows."""
    seen, result = set(), []
    for doc_id, text in sorted(input_rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            window = tuple(words[start : start + window_words])
            if window in seen:
                removed.update(range(start, start + window_words))
            seen.add(window)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        result.append((doc_id, remaining_words, len(words), len(removed)))
    return result


def run_removal(spark, input_rows, **options):
    output_rows = values(
        remove_repeated_passages(documents(spark, input_rows), **options)
    )
    return [
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in output_rows
    ]


@pytest.mark.parametrize("bucket_runs", [2, 1000])
def test_removal_matches_reference_on_shared_passages_and_edge_case_texts(
    scattered, bucket_runs
):
    rng = random.Random(3)
    passages = [random_text(rng, length) for length in (9, 19, 20, 21, 60)]
    texts = [
        "\n".join(rng.choice([*passages, random_text(rng, 15)]) for _ in range(4))
        for _ in range(60)
    ]
    input_rows = list(
        enumerate(EDGE_CASE_TEXTS + texts + [texts[0]] * 30 + EDGE_CASE_TEXTS, -5)
    )
    assert run_removal(
        scattered, input_rows, bucket_runs=bucket_runs
    ) == reference_removal(input_rows, 20)


@pytest.mark.parametrize("minimiser_words", [1, 3, 9])
def test_removal_matches_reference_on_two_word_vocabulary(scattered, minimiser_words):
    rng = random.Random(minimiser_words)
    input_rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(25)
    ]
    options = {"window_words": 8, "minimiser_words": minimiser_words, "bucket_runs": 10}
    assert run_removal(scattered, input_rows, **options) == reference_removal(
        input_rows, 8
    )


def test_preserves_whitespace_around_remaining_words(spark):
    docs = documents(
        spark, [(1, "a b c"), (2, " x\n\na\tb  c\ny é\n"), (3, "a b c\n"), (4, None)]
    )
    assert values(remove_repeated_passages(docs, window_words=3)) == [
        (1, "a b c", 3, 0),
        (2, " x\n\ny é\n", 6, 3),
        (3, "", 3, 3),
        (4, "", 0, 0),
    ]


def test_rows_with_duplicate_ids_do_not_interfere(spark):
    input_rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "p q r s a b c"),
        (2, "x y"),
        (None, "x y"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, input_rows), window_words=2, bucket_runs=1
    )
    assert values(result_df, "doc_id", "text") == [
        (1, "a b c"),
        (1, "a b c"),
        (2, "p q r s "),
        (2, "x y"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_removal(spark, []) == []


def test_repeated_passages_query_matches_reference(spark, medium_dir):
    input_rows = [
        (row["doc_id"], row["text"]) for row in table(medium_dir, "documents")
    ]
    assert values(queries.repeated_passages(spark, medium_dir)) == [
        (
            doc_id,
            n_words,
            n_removed,
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, remaining_words, n_words, n_removed in reference_removal(
            input_rows, 20
        )
    ]
