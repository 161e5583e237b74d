import random
import re

import pytest
from hypothesis import given, strategies

from filmloom.llm import queries
from filmloom.llm.cgk import find_closest_substring
from filmloom.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import frame, table, values

ITEM = "Which große river flows through the old capital, and why?"


def benchmark(spark, items):
    return with_clashing_columns(frame(spark, "item_id long, text string", items))


def reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return words


@given(
    strategies.text("abc", min_size=1, max_size=80),
    strategies.text("abcd", max_size=100),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_substring(pattern, text) == reference_closest_match(
        pattern, text
    )


@pytest.mark.parametrize("shard_bytes", [600, 1 << 20])
def test_finds_edited_items_with_high_recall_and_no_false_positives(
    scattered, shard_bytes
):
    rng = random.Random(6)
    items = [random_words(rng, length) for length in (5, 9, 14, 20, 20, 33, 47, 60)]
    texts = []
    for _ in range(240):
        item = rng.choice(items)
        edited_item = apply_random_edits(
            rng, item, len(item) // 5 + rng.choice([0, 0, 0, 2])
        )
        prefix, suffix = (random_words(rng, rng.choice([0, 1, 20])) for _ in range(2))
        texts.append(prefix + edited_item + suffix)
    expected = {
        (doc_id, item_id, len(item), *closest)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (closest := reference_closest_match(item, text))[0] <= len(item) // 5
    }
    docs = documents(scattered, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(scattered, enumerate(map(" ".join, items)))
    leaks = values(
        find_leaks(docs, benchmark_df, LeakSearchConfig(shard_bytes=shard_bytes))
    )
    assert set(leaks) <= expected and len(set(leaks)) == len(leaks)
    assert len(leaks) >= 0.98 * len(expected) > 150
    clean_ids = values(
        drop_contaminated(
            docs, benchmark_df, LeakSearchConfig(shard_bytes=shard_bytes)
        ),
        "doc_id",
    )
    assert set(clean_ids) == set(range(240)) - {doc_id for doc_id, *_ in leaks}


def test_finds_items_at_edit_limit_for_all_edit_patterns(spark):
    rng = random.Random(9)
    items = [random_words(rng, length) for length in (5, 14, 40, 59, 120)]
    texts, expected = [], []
    for item_id, item in [*enumerate(items)] * 8:
        n_edits = len(item) // 5
        position = rng.randint(0, len(item) - n_edits)
        inserted_words = random_words(rng, n_edits)
        deleted_positions = rng.sample(range(len(item)), n_edits)
        for edited_item in (
            item[:position] + item[position + n_edits :],
            item[:position] + inserted_words + item[position:],
            item[:position] + inserted_words + item[position + n_edits :],
            [word for index, word in enumerate(item) if index not in deleted_positions],
            apply_random_edits(rng, item, n_edits),
        ):
            prefix, suffix = (
                random_words(rng, rng.choice([0, 1, 20])) for _ in range(2)
            )
            text = prefix + edited_item + suffix
            expected.append(
                (len(texts), item_id, len(item), *reference_closest_match(item, text))
            )
            texts.append(" ".join(text))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        values(find_leaks(documents(spark, enumerate(texts)), benchmark_df)) == expected
    )


def test_finds_items_regardless_of_case_punctuation_and_position(spark):
    halves = ITEM.split("the old")
    texts = [
        ITEM.upper(),
        "“Which” große—river flows\nthrough the old capital… and why",
        f"{random_text(random.Random(7), 400_000)} {ITEM}",
        *halves,
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (8, ITEM),
        (3, ITEM),
        (3, ITEM),
        (4, None),
        (5, ""),
        (6, "one"),
        (None, "?!"),
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    assert values(find_leaks(docs, benchmark(spark, items))) == [
        (0, 3, 10, 0, 10),
        (1, 3, 10, 0, 10),
        (2, 3, 10, 0, 400_010),
    ]


def test_finds_items_within_and_adjacent_to_repeated_word_runs(spark):
    items = [
        (1, "no no no no no no"),
        (2, "no no no said the judge"),
        (3, "no no no yes no no"),
    ]
    docs = documents(spark, [(1, "well " + "no " * 500 + "said the judge")])
    assert values(find_leaks(docs, benchmark(spark, items)), "item_id", "edits") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_repeated_word_runs_do_not_cross_document_boundaries(spark):
    benchmark_df = benchmark(spark, [(1, "no no no no no no")])
    docs = documents(spark, enumerate(["no " * 20] * 3)).coalesce(1)
    assert values(find_leaks(docs, benchmark_df)) == [
        (doc_id, 1, 6, 0, 6) for doc_id in range(3)
    ]
    assert values(drop_contaminated(docs, benchmark_df)) == []


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = documents(
        spark, [(1, ITEM), (1, ITEM), (2, None), (3, "fine"), (3, "fine"), (None, ITEM)]
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(None, ITEM)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == [(2, None), (3, "fine"), (3, "fine")]


def test_empty_inputs_produce_no_leaks(spark):
    assert values(find_leaks(documents(spark, []), benchmark(spark, [(1, ITEM)]))) == []
    assert values(find_leaks(documents(spark, [(1, ITEM)]), benchmark(spark, []))) == []


def test_unreachable_recall_target_raises(spark):
    benchmark_df = benchmark(spark, [(1, random_text(random.Random(8), 20))])
    with pytest.raises(ValueError, match="recall"):
        find_leaks(
            documents(spark, []),
            benchmark_df,
            LeakSearchConfig(max_edit_share=0.45, samples_per_key=30),
        )


def test_leaks_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    def normalise_text(row):
        return " " + " ".join(re.findall(r"[^\W_]+", row["text"].casefold())) + " "

    items = [normalise_text(row) for row in table(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalise_text(row) for row in table(medium_dir, "documents")
    }
    expected = sorted(
        (n, any(item in text for item in items)) for n, text in texts.items()
    )
    assert (
        values(queries.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
