import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from filmloom.llm import queries
from filmloom.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    random_words,
    split_words,
)
from tests.support import frame, table, values


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def reference_groups(input_rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in input_rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in input_rows
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, radius)), np.uint64)
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert np.bitwise_count(masks).min() >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


@pytest.mark.parametrize("block_size", [3, 512])
def test_edges_produce_same_components_as_all_pairs_comparison(scattered, block_size):
    rng, fingerprints = random.Random(1), set()
    for _ in range(8):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5]))
            )
            fingerprints.add(value)
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    signed_edges = values(
        find_near_duplicate_edges(
            frame(scattered, "fingerprint long", signed_rows), 4, block_size
        )
    )
    edges = [(a % 2**64, b % 2**64) for a, b in signed_edges]
    reference_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_groups_match_reference_on_duplicates_and_edge_case_texts(scattered):
    rng = random.Random(2)
    words = random_words(rng, 400)
    near_duplicates = []
    for _ in range(40):
        words[rng.randrange(400)] = "Changed"
        near_duplicates.append(" ".join(words))
    texts = (
        EDGE_CASE_TEXTS
        + near_duplicates
        + [random_text(rng, 30)] * 40
        + ["ÉTÉ A b", "été a B", "ÉTÉ a b"]
    )
    input_rows = [*enumerate(texts, -3), (0, "one")]
    actual = values(
        group_near_duplicates(documents(scattered, [*input_rows, (None, "no id")]))
    )
    assert [
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ] == reference_groups(input_rows)


def test_simhash_query_matches_reference(spark, tiny_dir):
    input_rows = [(row["doc_id"], row["text"]) for row in table(tiny_dir, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in reference_groups(input_rows)
    ]
    assert values(queries.simhash_groups(spark, tiny_dir)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    input_rows = [
        (5, "a b c d e"),
        (2, "A  b c d\ne"),
        (2, "A  b c d\ne"),
        (7, None),
        (9, ""),
        (None, "z"),
    ]
    docs = documents(spark, input_rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text", "row") == [
        (2, "A  b c d\ne", "extra"),
        (7, None, "extra"),
    ]
    assert values(drop_near_duplicates(docs.select("doc_id", "text")), "doc_id") == [
        2,
        7,
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(documents(spark, []))) == []
