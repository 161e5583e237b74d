"""Helpers for passing Spark's Arrow batches to NumPy in blocks that fit the CPU cache."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmloom.llm.corpus import sanitize_text

BLOCK_BYTES = 1 << 20


def _block_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = (np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist()
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in blocks of about ``size`` bytes of ``text``. Longer texts are never split."""
    for batch in filter(len, batches):
        for row_slice in _block_slices(batch["text"], size):
            yield batch[row_slice]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel``, which maps a block of texts to one value per text, as an Arrow UDF."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[row_slice])
                for row_slice in _block_slices(texts, BLOCK_BYTES)
            ]
        )

    return arrow_udf(apply_in_blocks, return_type)(sanitize_text(text))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_feature_vectors(columns: Iterable[np.ndarray]) -> pa.Array:
    """Combine numeric columns into one ``array<float>`` per row."""
    matrix = np.column_stack(list(columns)).astype(np.float32)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
