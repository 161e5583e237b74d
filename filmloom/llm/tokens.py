"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from filmloom.llm.blocks import sizes_to_offsets, iter_text_blocks
from filmloom.llm.words import strings_from_buffer, to_utf8_buffer

_BLOCK_BYTES = 6 << 20
_MEMO_BYTES = 48 << 20
_PIECES_PER_CALL = 500

_PROBE_TEXT = "It's  a Test: 12 345,6 café! \u0301x \u00a0 \n\n of\tcuts .\n(Да) 'll, e.g. end.\n\n  "

# Byte lookup tables for whitespace, letters and word-ending punctuation.
_IS_WHITE, _IS_LETTER, _IS_MARK = (
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (whitespace, ascii_letters, "!#$%&*,.:;?")
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _word_end_mask(data: bytes) -> np.ndarray:
    """Flag word ends: whitespace after a visible character, or punctuation after a letter.

    The mask has one entry per byte, plus one for the end of the buffer.
    """
    padded = b"   " + data + b"\0"
    codes = np.frombuffer(padded, np.uint8)
    is_space, is_letter, is_punctuation = (
        np.frombuffer(padded.translate(table), bool)
        for table in (_IS_WHITE, _IS_LETTER, _IS_MARK)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, or E1 to E3.
    is_visible = (
        (codes[2:-1] > 0x20) & (codes[1:-2] != 0xC2) & (codes[:-3] - np.uint8(0xE1) > 2)
    )
    return is_visible & is_space[3:] | is_letter[2:-1] & is_punctuation[3:]


class _CachingEncoder:
    """Encoder that caches token ids per word, producing the same output several times faster.

    This requires a tokenizer whose tokens never cross word boundaries. If a check on a probe text
    fails, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._by_words = True
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_words = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def _encode_each(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = (
                pieces[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            sizes = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            ids = np.array(encoding.ids, np.uint32)
            yield pa.ListArray.from_arrays(
                sizes_to_offsets(sizes).astype(np.int32), ids
            )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        while self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        matches = pc.index_in(self._known, unique_pieces)
        slots = np.full(len(unique_pieces), -1)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        new_pieces = unique_pieces.take(cache_misses)
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_pieces]),
            pa.concat_arrays([self._known_ids, *self._encode_each(new_pieces)]),
        )
        return self._known_ids.take(slots)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = _word_end_mask(data) & self._by_words
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = strings_from_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:])]
        return ids.flatten().to_numpy(), ends


class DocumentEncoder:
    """Tokenizer that is broadcast to executors, so they do not need access to its file.

    Appends ``end_id`` to every document and adds no other special tokens.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's document ids, token counts and flat token ids. Runs on executors."""
        # Workers retain broadcast values between tasks, so the encoder's word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            ids, ends = state["encoder"].encode(block["text"])
            sizes = np.diff(ends, prepend=0).astype(np.int64) + 1
            yield block["doc_id"].to_numpy(), sizes, np.insert(ids, ends, self.end_id)
