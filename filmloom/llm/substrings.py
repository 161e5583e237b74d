"""Exact substring deduplication using super-k-mer partitioning.

The approach comes from k-mer counters (Li and Yan, "MSPKmerCounter", 2015). A window's minimiser is
the smallest hash among its word n-grams, so identical windows have the same minimiser. Consecutive
windows that share a minimiser form a *run*, which is shuffled to that minimiser's bucket as one
packed string. Each bucket then unpacks its windows and sorts them by content. Hashes are only used
for partitioning, never to decide that two windows are equal.

A first pass counts the minimisers. Runs with a unique minimiser skip the shuffle, and skewed
buckets are split by salting.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import ceil, col, collect_set, rank, struct, when
from xxhash import xxh64_intdigest

from filmloom.llm.blocks import (
    sizes_to_offsets,
    span_coverage_mask,
    concat_ranges,
    iter_text_blocks,
    rebatch_by_key,
)
from filmloom.llm.corpus import leaving_no_files, select_texts
from filmloom.llm.words import Words, rolling_hashes, strings_from_buffer
from filmloom.scratch import materialize, scratch_folder, write_table

_RUN_CACHE_BYTES = 16 << 20

# A span of windows in one document. ``version`` distinguishes different texts with the same id.
_SPAN_SCHEMA = "doc_id long, version long, start long, windows long"
_POSITION_COLUMNS = ["doc_id", "version", "start"]


def _hash_texts(texts: pa.Array) -> np.ndarray:
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, text_bytes), np.uint64, len(texts)).view(
        np.int64
    )


class _EmittedRunCache:
    """Bounded per-task cache of emitted runs, used to avoid shuffling the text of duplicates."""

    def __init__(self):
        self._earliest, self._bytes = {}, 0

    def unless_repeated(self, packed: bytes, position: tuple) -> bytes | None:
        earliest = self._earliest.get(packed, position)
        if earliest < position:
            return None
        self._bytes += len(packed)
        if self._bytes > _RUN_CACHE_BYTES:
            self._earliest, self._bytes = {}, 0
        self._earliest[packed] = position
        return packed


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side deduplication steps for windows of ``length`` words."""

    length: int
    minimiser_words: int

    def _runs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, window count and minimiser of each run."""
        hashes = rolling_hashes(words.hashes, self.minimiser_words).view(np.int64)
        max_offset = self.length - self.minimiser_words
        min_hashes = hashes[max_offset:].copy()
        for offset in range(max_offset):
            np.minimum(
                min_hashes, hashes[offset : offset + len(min_hashes)], out=min_hashes
            )
        starts = words.window_starts(self.length)
        minimisers = min_hashes[starts]

        # Also start a new run when the minimiser recurs, so no run contains duplicate windows.
        is_new_run = (hashes[starts + max_offset] == minimisers) | (
            np.diff(starts, prepend=-2) > 1
        )
        is_new_run[1:] |= minimisers[1:] != minimisers[:-1]
        run_starts = np.flatnonzero(is_new_run)
        return (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
            minimisers[run_starts],
        )

    def census(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one ``(doc_id, minimiser)`` row per run."""
        for block in iter_text_blocks(batches):
            words = Words(block["text"])
            run_starts, _, minimisers = self._runs(words)
            doc_ids = block["doc_id"].take(words.owners[run_starts])
            yield pa.record_batch({"doc_id": doc_ids, "minimiser": minimisers})

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign runs with a shared minimiser to buckets, omitting the text of known duplicates."""
        run_cache = _EmittedRunCache()
        for block in iter_text_blocks(batches):
            words = Words(block["text"])
            shared = block["shared"].flatten()
            runs = self._runs(words)
            shared_indices = pc.index_in(runs[-1], shared.field("minimiser"))
            is_shared = shared_indices.is_valid().to_numpy(zero_copy_only=False)
            run_starts, run_sizes, minimisers = (column[is_shared] for column in runs)
            n_parts = shared.field("parts").take(shared_indices.drop_null()).to_numpy()

            doc_indices = words.owners[run_starts]
            position_columns = {
                "doc_id": block["doc_id"].to_numpy()[doc_indices],
                "version": _hash_texts(block["text"])[doc_indices],
                "start": run_starts - words.bounds[doc_indices],
            }
            positions = list(
                zip(*(column.tolist() for column in position_columns.values()))
            )
            phrases = words.phrases(run_starts, run_sizes + self.length - 1)
            packed = pa.array(
                map(run_cache.unless_repeated, phrases, positions), pa.string()
            )
            salts = np.fromiter(map(hash, positions), np.int64, len(positions))
            buckets = pc.if_else(packed.is_valid(), minimisers + salts % n_parts, salts)
            yield pa.record_batch(
                position_columns
                | {
                    "windows": run_sizes,
                    "packed": packed,
                    "bucket": buckets,
                    "split": n_parts > 1,
                }
            )

    def judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the duplicate spans in each bucket.

        A window's first occurrence in one part of a salted bucket may duplicate an earlier one in
        another part, so it is also emitted as a candidate, with its text in ``packed``.
        """
        for runs in rebatch_by_key(batches, "bucket"):
            yield runs.filter(runs["packed"].is_null()).drop_columns(
                ["bucket", "split"]
            )
            runs = runs.filter(runs["packed"].is_valid())
            if len(runs):
                yield from self._sort_windows(
                    runs.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
                )

    def _sort_windows(self, runs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(runs["packed"])
        starts = words.window_starts(self.length)
        run_ids = words.owners[starts]
        positions = np.column_stack(
            [runs[name].to_numpy()[run_ids] for name in _POSITION_COLUMNS]
        )
        positions[:, -1] += starts - words.bounds[run_ids]

        word_ids = sliding_window_view(words.ids.astype(np.int32), self.length)[starts]
        keys = word_ids.view(f"V{4 * self.length}").ravel()
        _, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        is_dup = (positions != positions[first_indices[inverse]]).any(axis=1)

        def build_spans(
            indices: np.ndarray, counts: np.ndarray, packed: pa.Array
        ) -> pa.RecordBatch:
            position_columns = dict(zip(_POSITION_COLUMNS, positions[indices].T))
            return pa.record_batch(
                position_columns | {"windows": counts, "packed": packed}
            )

        span_starts = np.flatnonzero(np.diff(2 * run_ids + is_dup, prepend=-1))
        sizes = np.diff(span_starts, append=len(starts))
        mask = is_dup[span_starts]
        yield build_spans(
            span_starts[mask], sizes[mask], pa.nulls(mask.sum(), pa.string())
        )
        candidates = np.flatnonzero(
            ~is_dup & runs["split"].to_numpy(zero_copy_only=False)[run_ids]
        )
        phrases = pa.array(words.phrases(starts[candidates], self.length), pa.string())
        yield build_spans(candidates, np.ones_like(candidates), phrases)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove each word covered by a duplicate span, along with its trailing whitespace."""
        for block in iter_text_blocks(batches):
            words = Words(block["text"])
            spans = block["repeats"].flatten()
            span_counts = block["repeats"].value_lengths().fill_null(0)
            doc_indices = np.repeat(np.arange(len(block)), span_counts)
            same_text = (
                spans.field("version").to_numpy()
                == _hash_texts(block["text"])[doc_indices]
            )
            starts = (words.bounds[doc_indices] + spans.field("start").to_numpy())[
                same_text
            ]
            ends = (
                starts + spans.field("windows").to_numpy()[same_text] + self.length - 1
            )
            is_removed = span_coverage_mask(starts, ends, len(words))

            separator_offsets = words.text_bounds[1:] - 1
            next_starts = np.append(words.starts, len(words.data))[1:]
            gap_ends = np.minimum(next_starts, separator_offsets[words.owners])
            removed_bytes = (gap_ends - words.starts) * is_removed
            keep_mask = np.ones(len(words.data), bool)
            keep_mask[
                concat_ranges(words.starts[is_removed], removed_bytes[is_removed])
            ] = False
            keep_mask[separator_offsets] = False
            offsets = sizes_to_offsets(
                np.diff(words.text_bounds) - 1 - words.sums(removed_bytes)
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text": strings_from_buffer(
                        np.frombuffer(words.data, np.uint8)[keep_mask], offsets
                    ),
                    "n_words": words.counts,
                    "n_removed": words.sums(is_removed),
                }
            )


def _find_shared_minimisers(
    texts: DataFrame, processor: _WindowProcessor, bucket_runs: int
) -> DataFrame:
    """Return ``(doc_id, shared)``: non-unique minimisers and their salt counts (``parts``)."""
    output_path = scratch_folder(texts.sparkSession, "minimisers")
    with leaving_no_files(texts.sparkSession):
        runs = materialize(
            texts.mapInArrow(processor.census, "doc_id long, minimiser long")
        )
        shared = materialize(
            runs.groupBy("minimiser")
            .count()
            .filter("count > 1")
            .select("minimiser", ceil(col("count") / bucket_runs).alias("parts"))
        )
        by_document = runs.join(shared, "minimiser").groupBy("doc_id")
        minimiser_set = collect_set(struct("minimiser", "parts")).alias("shared")
        return write_table(by_document.agg(minimiser_set), output_path)


def _find_repeated_spans(runs: DataFrame, processor: _WindowProcessor) -> DataFrame:
    """Return ``(doc_id, repeats)``: each document's spans of windows that also occur earlier."""
    spans = (
        runs.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(processor.judge, f"{_SPAN_SCHEMA}, packed string")
    )
    # A window has at most one candidate per part of its bucket. Confirmed duplicates pass through.
    is_confirmed = col("packed").isNull()
    rank_window = Window.partitionBy(
        "packed", when(is_confirmed, col("doc_id"))
    ).orderBy(*_POSITION_COLUMNS)
    return (
        spans.withColumn("rank", rank().over(rank_window))
        .filter(is_confirmed | (col("rank") > 1))
        .groupBy("doc_id")
        .agg(collect_set(struct("version", "start", "windows")).alias("repeats"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    minimiser_words: int = 8,
    bucket_runs: int = 1000,
) -> DataFrame:
    """Remove passages that also occur earlier and return ``(doc_id, text, n_words, n_removed)``.

    Words are split on ASCII whitespace. A word is removed if it falls in a window of
    ``window_words`` words that also occurs in a document with a smaller id, or earlier in the same
    one. Duplicates are detected on the original input, and remaining words keep their trailing
    whitespace.

    Null texts become empty, and texts shorter than a window are unchanged. Duplicate rows count as
    one document and get the same result; different texts with the same id are ordered by hash.
    ``minimiser_words`` and ``bucket_runs`` (the run count above which a bucket is split) only
    affect performance.
    """
    if window_words < 2 or minimiser_words < 1:
        raise ValueError(
            "A window has at least two words, and a minimiser at least one."
        )
    processor = _WindowProcessor(window_words, min(minimiser_words, window_words))
    texts = select_texts(docs)
    # Keep both joins of the texts in one plan so they reuse the same shuffle. Sorting lets a task
    # see first occurrences first, and keeps bucket assignment deterministic across task retries.
    runs = (
        texts.join(_find_shared_minimisers(texts, processor, bucket_runs), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            processor.pack, f"{_SPAN_SCHEMA}, packed string, bucket long, split boolean"
        )
    )
    return texts.join(
        _find_repeated_spans(runs, processor), "doc_id", "left"
    ).mapInArrow(
        processor.cut, "doc_id long, text string, n_words long, n_removed long"
    )
