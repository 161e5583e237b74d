"""Quality filters for repetition within a document, computed from a word-level suffix array.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Repeats are derived from intervals
of the longest-common-prefix (LCP) array (Abouelhoda, Kurtz and Ohlebusch, 2004).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, lit, regexp_count, split

from filmloom.llm.blocks import span_coverage_mask, apply_text_kernel
from filmloom.llm.corpus import select_texts
from filmloom.llm.words import Words

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,
    repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for detecting repeats and filtering repetitive documents.

    The base rules are ``min_words`` and ``max_repeat_word_percent``. The other limits cap the
    fraction of word characters covered by repeats and the length of the longest repeat in words.
    """

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 200


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next.

    The last symbol must be unique. Each doubling step sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    active_indices = np.arange(size)
    keys = symbols
    rank = np.zeros(size, np.int32)
    ranks_by_level = []
    while len(active_indices):
        key_order = np.argsort(keys)
        suffix_array[active_indices] = suffixes = suffix_array[active_indices][
            key_order
        ]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(active_indices * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        active_indices = active_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = (
            rank[suffixes].astype(np.int64) * size
            + rank[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank)

    lcp = np.zeros(max(size - 1, 0), np.int64)
    for level in reversed(range(len(ranks_by_level) - 1)):
        rank = ranks_by_level[level]
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += 1 << level
    return suffix_array, lcp


def _find_maximal_repeats(
    words: Words, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each maximal repeat occurrence not nested in a longer one."""
    # Give each text a disjoint alphabet and a sentinel, so a block needs only one suffix array.
    alphabet_size = len(words.vocabulary) + 1
    text_indices = np.arange(len(words.counts))
    symbols = np.insert(
        words.owners * alphabet_size + words.ids + 1,
        words.bounds[1:],
        text_indices * alphabet_size,
    )
    suffix_array, lcp = build_suffix_array(symbols)

    # The innermost LCP interval containing a suffix gives the longest repeat that starts there.
    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[suffix_array[:-1]] = lcp
    repeat_lengths[suffix_array[1:]] = np.maximum(repeat_lengths[suffix_array[1:]], lcp)
    repeat_lengths = np.delete(repeat_lengths, words.bounds[1:] + text_indices)
    extends_left = np.diff(repeat_lengths, prepend=0) < 0
    starts = np.flatnonzero((repeat_lengths >= min_length) & ~extends_left)
    return starts, repeat_lengths[starts]


def _merge_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Merge each text's consecutive flagged words into ``[start, end)`` spans of word offsets."""
    run_starts = np.flatnonzero(np.diff(2 * words.owners + mask, prepend=-1))
    span_starts = run_starts[mask[run_starts]]
    lengths = np.diff(run_starts, append=len(words))[mask[run_starts]]
    local_starts = span_starts - words.bounds[words.owners[span_starts]]
    spans = pa.StructArray.from_arrays(
        [local_starts, local_starts + lengths], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.bounds).astype(np.int32), spans
    )


def _compute_metrics(texts: pa.Array, min_length: int) -> pa.Array:
    words = Words(texts)
    starts, lengths = _find_maximal_repeats(words, min_length)
    repeat_mask = span_coverage_mask(starts, starts + lengths, len(words))
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    word_lengths = words.lookup(pc.utf8_length(words.vocabulary))
    metrics = {
        "n_words": words.counts,
        "word_chars": words.sums(word_lengths),
        "n_repeat_words": words.sums(repeat_mask),
        "repeat_chars": words.sums(word_lengths * repeat_mask),
        "longest_repeat": longest_repeat,
        "repeat_spans": _merge_spans(words, repeat_mask),
    }
    return pa.record_batch(metrics).to_struct_array()


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute each document's repetition metrics and ``kept`` flag without a shuffle.

    Words are split on ASCII whitespace. A repeat is a sequence of at least ``min_repeat_words``
    words that occurs more than once, overlaps included. ``repeat_spans`` is the union of all
    occurrences, as word offsets; ``n_repeat_words`` and ``covered_fraction`` give its size in words
    and as a fraction of ``word_chars``. ``n_symbols`` counts the characters ``#*$%&|<>``, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    Limits are inclusive. Null or empty text gets 0 for every metric and fails the minimum length
    check. Memory per text is O(n log r) for n words and a longest repeat of length r.
    """
    metrics = apply_text_kernel(
        partial(_compute_metrics, min_length=limits.min_repeat_words),
        _METRICS_SCHEMA,
        "text",
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    doc_metrics = select_texts(docs).select(
        "doc_id",
        metrics.alias("measures"),
        regexp_count("text", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    n_dup_lines = (F.size("lines") - F.size(array_distinct("lines"))).cast("long")
    base_failed = (col("n_words") < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_word_percent * col("n_words")
    )
    within_limits = (col("covered_fraction") <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    return (
        doc_metrics.select(
            "doc_id", "measures.*", "n_symbols", n_dup_lines.alias("n_dup_lines")
        )
        .withColumn("covered_fraction", expr("repeat_chars / greatest(word_chars, 1)"))
        .withColumns({"base_failed": base_failed, "kept": ~base_failed & within_limits})
        .drop("repeat_chars")
    )
