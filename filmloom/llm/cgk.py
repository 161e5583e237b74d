"""Locality-sensitive hashing (LSH) for sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the symbol and step decides whether to
advance. Two walks misaligned by an edit soon realign, so a small edit distance becomes a small
Hamming distance. Sampling a few coordinates of the embedding then gives a hash key, and each table
uses an independent walk and sample (Zhang and Zhang, "EmbedJoin", 2017).
"""

from collections.abc import Sequence

import numpy as np

# A walk advances on half of its steps, so later coordinates of the embedding are mostly padding.
_STEPS_PER_SYMBOL = 2


class CgkTables:
    """Random parameters for ``count`` LSH tables over windows of up to ``max_length`` symbols."""

    def __init__(self, count: int, num_samples: int, max_length: int, seed: int):
        rng = np.random.default_rng(seed)

        def draw_odd_integers(*shape: int) -> np.ndarray:
            return rng.integers(0, 1 << 64, shape, np.uint64) | np.uint64(1)

        self.count = count
        self._coins = draw_odd_integers(_STEPS_PER_SYMBOL * max_length, count)
        self._weights = draw_odd_integers(num_samples + 1, count)
        # Stratify over equal-width intervals so that samples rarely hit the same symbol.
        self._sampled = (
            np.arange(num_samples)[:, None] + rng.random((num_samples, count))
        ) / num_samples

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return embeddings of shape (steps, windows, tables), with 0 once a walk exits its window.

        ``windows`` has one row of symbols per window. Symbols are 64-bit hashes, and 0 is padding.
        """
        padded = np.pad(windows, ((0, 0), (0, 1)))
        starts = np.arange(0, padded.size, padded.shape[1])
        positions = np.repeat(starts[:, None], self.count, axis=1)
        embeddings = np.empty(
            (_STEPS_PER_SYMBOL * windows.shape[1], *positions.shape), np.uint64
        )
        for symbols, multipliers in zip(embeddings, self._coins):
            symbols[:] = padded.take(positions)
            positions += (symbols * multipliers).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the length and sampled embedding coordinates into one key per (window, table)."""
        embeddings = self.embed(windows)
        table_indices = np.arange(self.count)
        keys = self._weights[-1] * np.uint64(windows.shape[1])
        for relative_positions, weights in zip(self._sampled, self._weights):
            keys = (
                keys
                + embeddings[
                    (relative_positions * len(embeddings)).astype(int), :, table_indices
                ].T
                * weights
            )
        return keys


def find_closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance to a substring of ``text`` and the first such match's end.

    Uses the bit-parallel algorithm of Myers (1999) with arbitrary-precision integers.
    """
    symbol_masks = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_row & 1) - (horizontal_neg >> last_row & 1)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best
