"""Vectorised word splitting for blocks of texts, using flat arrays to avoid per-word Python code."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from filmloom.llm.blocks import sizes_to_offsets, concat_ranges

# Lookup tables that flag which byte values are part of a word.
NOT_SPACE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
NOT_SPACE_OR_PUNCTUATION = bytes(
    byte > 0x7F or chr(byte).isalnum() for byte in range(256)
)

# An odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` offsets delimiting them."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def strings_from_buffer(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the slices of ``data`` between consecutive offsets."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def _to_space_terminated_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    return to_utf8_buffer(
        pc.binary_join_element_wise(strings.cast(pa.string()), "", " ")
    )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` values."""
    combined = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        combined += hashes[offset : offset + len(combined)]
        combined *= _HASH_MULTIPLIER
    return combined


class Words:
    """The words of a block of texts, indexed as one flat sequence.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[text_bounds[t]:text_bounds[t +
    1]]``, including one appended space, and has ``counts[t]`` words starting at ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self.data, self.text_bounds = _to_space_terminated_buffer(texts)
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _strings(self) -> pa.Array:
        words_and_gaps = strings_from_buffer(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self._strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.intp)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across blocks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.bounds])

    def lookup(self, vocab_values: pa.Array) -> np.ndarray:
        """Map each word to the value computed for its vocabulary entry."""
        return vocab_values.to_numpy(zero_copy_only=False)[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Return the given spans of one or more words, each joined by single spaces."""
        buffer, offsets = _to_space_terminated_buffer(self._strings)
        spans = map(
            slice, offsets[starts].tolist(), (offsets[starts + lengths] - 1).tolist()
        )
        return map(buffer.__getitem__, spans)
