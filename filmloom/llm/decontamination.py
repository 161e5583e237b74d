"""Detect benchmark items in documents, including copies with word-level edits.

Items and item-sized document windows get locality-sensitive hash (LSH) keys from the CGK embedding
of their words. Collisions are verified by exact edit distance. The number of tables is doubled
until the target recall is reached on randomly edited copies of the items.

A CGK walk rarely realigns after a deleted or inserted clause, regardless of the number of tables.
Each item is therefore also split into ``max_edits + 1`` segments. Every match contains at least one
unedited segment, so also checking the passages around these segments guarantees full recall.

A window is a candidate only if enough of its bigrams occur in items of the same length. An edit
destroys at most two bigrams, so this prefilter loses no matches and avoids embedding most text.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from filmloom.frames import union_all
from filmloom.llm.blocks import sizes_to_offsets, apply_text_kernel, concat_ranges
from filmloom.llm.cgk import CgkTables, find_closest_substring
from filmloom.llm.corpus import filter_with_doc_id, sanitize_text
from filmloom.llm.words import NOT_SPACE_OR_PUNCTUATION, Words, rolling_hashes
from filmloom.scratch import materialize, materialize_with_metric

_TABLE_COUNTS = (16, 32, 64, 128, 256, 512, 1024)
_RECALL_TRIALS = 1000
_MAX_CELLS_PER_CHUNK = 1 << 21
_SEED = 0
_LENGTH_BITS = 32

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, item_words: long, edits: long, end_word: long>>"
)
_MATCH_TYPE = pa.struct(
    dict.fromkeys(["item_id", "item_words", "edits", "end_word"], pa.int64())
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for benchmark leak detection.

    A passage matches an item if their word-level edit distance is at most ``max_edit_share`` of the
    item's word count. Items with fewer than ``min_item_words`` words are too short to prove a leak
    and are skipped. Every match is found; ``target_recall`` applies to the LSH tables alone, with
    the maximum number of edits placed at random. The benchmark is indexed in shards of about
    ``shard_bytes`` to bound the broadcast size, and each shard takes one pass over the corpus.
    """

    max_edit_share: float = 0.2
    min_item_words: int = 5
    target_recall: float = 0.99
    samples_per_key: int = 3
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if not 0 <= self.max_edit_share < 0.5 or self.min_item_words < 2:
            raise ValueError(
                "max_edit_share must be below 0.5, and min_item_words at least 2."
            )

    def max_edits(self, length: int) -> int:
        """Return the maximum number of edits allowed for an item of ``length`` words."""
        return int(length * self.max_edit_share + 1e-9)


def _tokenize_words(texts: pa.Array) -> Words:
    """Split texts into case-folded runs of letters and digits."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    cleaned = pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return Words(cleaned, NOT_SPACE_OR_PUNCTUATION)


def _simulate_edited_window(
    symbols: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly edit a copy of an item, then trim or pad with random words to keep its length."""
    random_symbols = rng.integers(0, 1 << 64, 2 * num_edits, np.uint64).tolist()
    edited = list(symbols)
    for new_symbol in random_symbols[:num_edits]:
        position = rng.integers(len(edited))
        edited[position : position + 1] = (
            [new_symbol],
            [],
            [new_symbol, edited[position]],
        )[rng.integers(3)]
    return (edited + random_symbols[num_edits:])[: len(symbols)]


def _split_into_chunks(
    starts: np.ndarray, length: int, tables: CgkTables
) -> list[np.ndarray]:
    chunk_size = max(_MAX_CELLS_PER_CHUNK // (length * tables.count), 1)
    return [
        starts[offset : offset + chunk_size]
        for offset in range(0, len(starts), chunk_size)
    ]


def _hash_sequences(tables: CgkTables, sequences: list[list[int]]) -> np.ndarray:
    """Return the LSH keys of whole sequences, with shape (sequences, tables)."""
    lengths = np.array([len(sequence) for sequence in sequences])
    keys = np.empty((len(sequences), tables.count), np.uint64)
    for length in np.unique(lengths).tolist():
        for indices in _split_into_chunks(
            np.flatnonzero(lengths == length), length, tables
        ):
            keys[indices] = tables.keys(
                np.array([sequences[i] for i in indices], np.uint64)
            )
    return keys


def _build_tables_for_recall(
    items: list[list[int]], config: LeakSearchConfig
) -> CgkTables:
    """Build the fewest LSH tables that reach the target recall on edited copies of the items."""
    rng = np.random.default_rng(_SEED)
    originals = [items[i] for i in rng.integers(len(items), size=_RECALL_TRIALS)]
    edited_copies = [
        _simulate_edited_window(item, config.max_edits(len(item)), rng)
        for item in originals
    ]
    for count in _TABLE_COUNTS:
        tables = CgkTables(count, config.samples_per_key, max(map(len, items)), _SEED)
        recall = (
            (
                _hash_sequences(tables, originals)
                == _hash_sequences(tables, edited_copies)
            )
            .any(axis=1)
            .mean()
        )
        if recall >= config.target_recall:
            return tables
    raise ValueError(
        f"{count} tables reach a recall of only {recall}; use fewer samples per key."
    )


class _BigramFilter:
    """Maps bigrams to the lengths of items containing them. Errors are false positives only."""

    def __init__(self, items: Words):
        hash_bits = max(len(items).bit_length() + 2, 18)
        self._shift = np.uint64(64 - hash_bits)
        self._lengths = np.zeros(1 << hash_bits, np.uint32)
        length_masks = (1 << items.counts % _LENGTH_BITS).astype(np.uint32)
        np.bitwise_or.at(
            self._lengths, self._slots(items), length_masks[items.owners[:-1]]
        )
        self._most_stutters = items.sums(np.diff(items.ids, prepend=-1) == 0).max()

    def _slots(self, words: Words) -> np.ndarray:
        return (rolling_hashes(words.hashes, 2) >> self._shift).view(np.int64)

    def windows(
        self, words: Words, max_edits_by_length: Mapping[int, int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield item lengths with the word offsets where a match within the edit limit may start."""
        length_masks = self._lengths[self._slots(words)]
        hits = np.flatnonzero(length_masks)
        # In a run of one repeated word, a match can use only a few bigrams from either end.
        # Runs, like matches, never cross text boundaries.
        is_repeat = (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
        cumulative_repeats = sizes_to_offsets(is_repeat)
        max_repeats = self._most_stutters
        repeats_at_start, repeats_at_end = cumulative_repeats.take(
            [hits - max_repeats, hits + max_repeats + 1], mode="clip"
        )
        hits = hits[repeats_at_end - repeats_at_start <= 2 * max_repeats]
        length_masks = length_masks[hits]
        get_hits_for_bit = cache(
            lambda bit: hits[(length_masks >> bit & 1).astype(bool)]
        )
        for length, max_edits in max_edits_by_length.items():
            min_bigrams = length - 1 - 2 * max_edits
            max_span = length - 1 + max_edits
            if not min_bigrams:
                yield length, np.arange(len(words))
                continue
            bigram_positions = get_hits_for_bit(length % _LENGTH_BITS)
            earliest_starts = np.maximum(
                bigram_positions[min_bigrams - 1 :] - max_span + 1, 0
            )
            start_counts = np.maximum(
                bigram_positions[: len(earliest_starts)] - earliest_starts + 1, 0
            )
            if start_counts.any():
                yield length, np.unique(concat_ranges(earliest_starts, start_counts))


class _PigeonholeFilter:
    """Indexes items of one length as ``max_edits + 1`` segments, so one always stays unedited."""

    def __init__(self, items: list[list[int]], length: int, max_edits: int):
        item_indices = np.flatnonzero([len(item) == length for item in items])
        self._size = length // (max_edits + 1)
        self._reach = length + max_edits - self._size + 1
        truncated_items = np.array(
            [items[i][: (max_edits + 1) * self._size] for i in item_indices], np.uint64
        )
        keys = rolling_hashes(truncated_items.ravel(), self._size)[:: self._size]
        order = np.argsort(keys)
        rows, segment_indices = np.divmod(order, max_edits + 1)
        self._keys, self._items, self._offsets = (
            keys[order],
            item_indices[rows],
            segment_indices * self._size,
        )

    def collisions(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return ``item * len(words) + start`` for segment hits in passages at sorted ``starts``."""
        sizes = np.minimum(np.diff(starts, append=len(words)), self._reach)
        positions = concat_ranges(starts, sizes)
        segments = words.hashes.take(
            positions[:, None] + np.arange(self._size), mode="clip"
        )
        keys = rolling_hashes(segments.ravel(), self._size)[:: self._size]
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        hits = concat_ranges(bucket_starts, counts)
        positions = positions.repeat(counts)
        text_starts = words.bounds[
            np.searchsorted(words.bounds, positions, "right") - 1
        ]
        item_starts = np.maximum(positions - self._offsets[hits], text_starts)
        return np.unique(self._items[hits] * len(words) + item_starts)


class _ItemIndex:
    """The search index for one shard of the benchmark."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        words = _tokenize_words(items["text"].combine_chunks())
        eligible_indices = np.flatnonzero(words.counts >= config.min_item_words)
        spans = [slice(*words.bounds[i : i + 2]) for i in eligible_indices]
        word_strings = words.lookup(words.vocabulary)
        self._ids = items["item_id"].take(eligible_indices).to_pylist()
        self._words = [word_strings[span].tolist() for span in spans]
        self._max_edits = {
            len(item): config.max_edits(len(item)) for item in self._words
        }
        if not spans:
            return
        sequences = [words.hashes[span].tolist() for span in spans]
        self._tables = _build_tables_for_recall(sequences, config)
        keys = _hash_sequences(self._tables, sequences).ravel()
        order = np.argsort(keys)
        self._keys, self._item_of_key = keys[order], (
            order // self._tables.count
        ).astype(np.int32)
        self._pairs = _BigramFilter(words)
        self._pieces = {
            length: _PigeonholeFilter(sequences, length, max_edits)
            for length, max_edits in self._max_edits.items()
        }

    def _collisions(self, words: Words) -> Iterator[np.ndarray]:
        """Yield ``item * len(words) + start`` for windows sharing a key or segment with an item."""
        for length, candidate_starts in self._pairs.windows(words, self._max_edits):
            for starts in _split_into_chunks(candidate_starts, length, self._tables):
                text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
                positions = starts[:, None] + np.arange(length)
                windows = words.hashes.take(positions, mode="clip") * (
                    positions < text_ends[:, None]
                )
                window_indices, item_indices = self._look_up(windows)
                yield np.unique(item_indices * len(words) + starts[window_indices])
                yield self._pieces[length].collisions(words, starts)

    def _look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and item index of every LSH collision."""
        keys = self._tables.keys(windows).ravel()
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        window_indices = np.arange(len(keys)).repeat(counts) // self._tables.count
        return window_indices, self._item_of_key[
            concat_ranges(bucket_starts, counts)
        ].astype(np.int64)

    def _closest(
        self, words: Words, item_index: int, text_index: int, starts: np.ndarray
    ) -> tuple[int, int]:
        """Return the edit distance and end offset of the best match near the colliding windows."""
        length = len(self._words[item_index])
        text_start, text_end = words.bounds[text_index : text_index + 2].tolist()
        candidates = []
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * length) + 1
        ):
            start = max(cluster[0] - length, text_start)
            end = min(cluster[-1] + 2 * length, text_end)
            passage = words.vocabulary.take(words.ids[start:end]).to_numpy(
                zero_copy_only=False
            )
            distance, match_end = find_closest_substring(
                self._words[item_index], passage
            )
            candidates.append((distance, start + match_end - text_start))
        return min(candidates)

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        matches_by_text = [[] for _ in range(len(texts))]
        words = _tokenize_words(texts)
        if self._words and (collisions := list(self._collisions(words))):
            item_indices, starts = np.divmod(
                np.unique(np.concatenate(collisions)), len(words)
            )
            text_indices = np.searchsorted(words.bounds, starts, "right") - 1
            windows = zip(item_indices.tolist(), text_indices.tolist(), starts.tolist())
            for (item_index, text_index), group in groupby(
                windows, key=lambda window: window[:2]
            ):
                distance, end = self._closest(
                    words,
                    item_index,
                    text_index,
                    np.array([start for *_, start in group]),
                )
                if distance <= self._max_edits[length := len(self._words[item_index])]:
                    matches_by_text[text_index].append(
                        (self._ids[item_index], length, distance, end)
                    )
        return pa.array(matches_by_text, pa.list_(_MATCH_TYPE))


def _match_shard(items: DataFrame, config: LeakSearchConfig) -> Column:
    index = _ItemIndex(items.toArrow().sort_by("text"), config)
    # Pickle by value so that executors do not need this library installed.
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(index)}
    )

    def find_matches(texts: pa.Array) -> pa.Array:
        state = broadcast_index.value
        if "index" not in state:
            state["index"] = cloudpickle.loads(state["pickled"])
            del state["pickled"]
        return state["index"].matches(texts)

    return apply_text_kernel(find_matches, _MATCHES_SCHEMA, "text")


def _iter_shard_matches(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[Column]:
    min_item_id = F.min("item_id").cast("long").alias("item_id")
    deduplicated_df = benchmark.groupBy(sanitize_text().alias("text")).agg(min_item_id)
    items, total_bytes = materialize_with_metric(
        deduplicated_df, "sum(octet_length(text))"
    )
    num_shards = max(math.ceil((total_bytes or 0) / config.shard_bytes), 1)
    for shard in range(num_shards):
        yield _match_shard(
            items.filter(f"pmod(xxhash64(text), {num_shards}) = {shard}"), config
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``(doc_id, item_id, item_words, edits, end_word)`` for each item found in a document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of letters and digits,
    compared case-insensitively. ``edits`` is the edit distance of the closest passage (the first on
    a tie), and ``end_word`` is its exclusive end offset. Items are deduplicated by text, keeping
    the smallest id. Null and empty texts on either side never match. The corpus is not shuffled.
    """
    return union_all(
        materialize(filter_with_doc_id(docs).select("doc_id", inline(matches)))
        for matches in _iter_shard_matches(benchmark, config)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose text matches a benchmark item (see `find_leaks`), preserving all columns."""
    for shard, matches in enumerate(_iter_shard_matches(benchmark, config)):
        # Materialize between shards so that a task never holds more than one shard's index.
        docs = (materialize(docs) if shard else docs).filter(size(matches) == 0)
    return docs
