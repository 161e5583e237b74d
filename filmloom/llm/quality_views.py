"""Feature extraction for the quality classifier's content and metadata views."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    replace,
    xxhash64,
)

from filmloom.llm.blocks import to_feature_vectors, apply_text_kernel
from filmloom.llm.corpus import sanitize_text
from filmloom.llm.words import Words

_WORD_BINS = 32
_CATEGORY_BINS = 16

# Each pattern yields one feature: the fraction of a text's words that match it.
_WORD_SHAPES = {
    "plain": r"^\pL\p{Ll}*[.,;:!?]?$",
    "short": r"^\pL{1,3}$",
    "all capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[#*$%&|<>{}=]",
    "piled punctuation": r"[!?.,]{2}",
    "ends a sentence": r"[.!?]$",
}


def _shares(words: Words) -> Iterator[np.ndarray]:
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    for pattern in _WORD_SHAPES.values():
        yield words.sums(
            words.lookup(pc.match_substring_regex(words.vocabulary, pattern))
        ) / n_words

    text_word_keys = words.owners * len(words.vocabulary) + words.ids
    yield words.sums(np.diff(text_word_keys, prepend=-1) == 0) / n_words
    distinct_keys, counts = np.unique(text_word_keys, return_counts=True)
    text_indices = distinct_keys // max(len(words.vocabulary), 1)
    yield np.bincount(text_indices, minlength=n_texts) / n_words
    yield np.bincount(text_indices, counts * (counts - 1.0), n_texts) / n_words**2

    bins = words.owners * _WORD_BINS + (words.hashes % np.uint64(_WORD_BINS)).astype(
        np.int64
    )
    yield from np.bincount(bins, minlength=n_texts * _WORD_BINS).reshape(
        -1, _WORD_BINS
    ).T / n_words


def _extract_content_features(texts: pa.Array) -> pa.Array:
    return to_feature_vectors(map(np.sqrt, _shares(Words(texts))))


def content_view(text: Column | str = "text") -> Column:
    """Build an ``array<float>`` of sqrt-scaled word shape, repetition and hashed word rates."""
    return apply_text_kernel(_extract_content_features, "array<float>", text)


def metadata_view(
    categorical_cols: Sequence[str] = ("source", "lang"),
    size_cols: Sequence[str] = ("n_chars",),
) -> Column:
    """Build an ``array<float>`` of non-lexical features.

    Includes hash-encoded ``categorical_cols`` (null is its own category), log-scaled ``size_cols``
    (null is treated as 0), and page layout features: line count, mean line length and bytes per
    character.
    """
    text = sanitize_text()
    n_bytes = octet_length(text)
    n_lines = n_bytes - octet_length(replace(text, lit("\n"))) + 1
    numeric_values = [
        *(greatest(col(name), lit(0)) for name in size_cols),
        n_lines,
        n_bytes / n_lines,
    ]
    features = [log1p(value) / 4 for value in numeric_values] + [
        (n_bytes + 1) / (length(text) + 1)
    ]
    for name in categorical_cols:
        hash_bin = pmod(xxhash64(name), lit(_CATEGORY_BINS))
        features += [hash_bin == index for index in range(_CATEGORY_BINS)]
    return array(*(feature.cast("float") for feature in features))
