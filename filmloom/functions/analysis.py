"""Tokenize English and Russian text and convert the tokens to index terms.

Tokenization runs in the JVM. Spark has no stemmer, so terms come from an Arrow UDF, which stems
each distinct token once per task and counts with NumPy. Term frequencies and document length are
therefore computed per row, so indexing avoids a shuffle that frequent terms could skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    transform,
)
from pyspark.sql.types import ArrayType

from filmloom.functions.stemming import english_stem, russian_stem
from filmloom.schemas import LONG, TEXT, record

# Matches runs of letters, digits and underscores with their combining marks. Apostrophes and full
# stops are allowed between two letters or two digits; commas and semicolons only between digits.
# The quantifiers are possessive so that the JVM matches very long words without recursion.
TOKEN_PATTERN = (
    r"(?:\p{L}[\p{L}\p{M}]*+(?:['’.](?=\p{L}))?+"
    r"|\p{Nd}[\p{Nd}\p{M}]*+(?:['’.,;](?=\p{Nd}))?+"
    r"|_\p{M}*+)++"
)

# Stop words are serialized with every task; a longer list is treated as a configuration error.
MAX_STOP_WORDS = 100_000

_TOKEN_CACHE_SIZE = 1 << 18


def raw_tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving order and case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order."""
    return transform(raw_tokens(text), lower)


def _encode_tokens(
    token_lists: pa.ListArray, to_term: Callable[[str], str | None]
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row indices and term IDs of retained tokens, and the batch's sorted vocabulary."""
    encoded_tokens = token_lists.flatten().dictionary_encode()
    distinct_tokens = encoded_tokens.dictionary.to_numpy(zero_copy_only=False)
    terms = pa.array(list(map(to_term, distinct_tokens)), pa.string())
    vocabulary = terms.drop_null().unique().sort()
    ids = (
        pc.index_in(terms, vocabulary)
        .fill_null(-1)
        .to_numpy()[encoded_tokens.indices.to_numpy()]
    )
    has_term = ids >= 0
    return (
        pc.list_parent_indices(token_lists).to_numpy()[has_term],
        ids[has_term],
        vocabulary,
    )


def _group_by_row(values: pa.Array, rows: np.ndarray, row_count: int) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Tokenizer:
    """Basic analyzer that uses each lowercased token as its index term."""

    def term(self, token: str) -> str | None:
        """Return the index term for a token, or None if the token is filtered out."""
        return token.lower()

    def terms(self, text: Column | str) -> Column:
        """Return the terms in order, including duplicates. Null text yields an empty array."""

        def extract_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_term = lru_cache(_TOKEN_CACHE_SIZE)(self.term)
            for batch in batches:
                rows, term_ids, vocabulary = _encode_tokens(batch, to_term)
                yield _group_by_row(vocabulary.take(term_ids), rows, len(batch))

        return arrow_udf(extract_terms, ArrayType(TEXT))(raw_tokens(text))

    def term_counts(self, text: Column | str) -> Column:
        """Return a ``(term, tf, dl)`` struct for each distinct term, sorted by term.

        ``tf`` is the term frequency and ``dl`` is the document length in terms.
        """

        def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            to_term = lru_cache(_TOKEN_CACHE_SIZE)(self.term)
            for batch in batches:
                rows, term_ids, vocabulary = _encode_tokens(batch, to_term)
                keys, tf = np.unique(rows << 32 | term_ids, return_counts=True)
                key_rows = keys >> 32
                columns = [
                    vocabulary.take(keys & 0xFFFFFFFF),
                    tf,
                    np.bincount(rows)[key_rows],
                ]
                counts = pa.StructArray.from_arrays(columns, ["term", "tf", "dl"])
                yield _group_by_row(counts, key_rows, len(batch))

        return_type = ArrayType(record(term=TEXT, tf=LONG, dl=LONG))
        return arrow_udf(count_terms, return_type)(raw_tokens(text))


@dataclass(frozen=True)
class Analyzer(Tokenizer):
    """Text analysis pipeline shared by documents and queries.

    The same steps apply to every token, in order: lowercasing, English stop word removal, English
    stemming, possessive removal, Russian stop word removal and Russian stemming.
    The stemmer usually strips the trailing s before possessive removal runs, so "sheriff's" is
    indexed as "sheriff'".
    """

    english_stop_words: frozenset[str] = frozenset()
    russian_stop_words: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> "Analyzer":
        """Create an analyzer from a stop word table with columns ``(word, lang)``."""
        rows = stop_words.where("lang IN ('en', 'ru')").take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise ValueError(f"An analyzer takes at most {MAX_STOP_WORDS} stop words.")
        return cls(
            *(
                frozenset(r.word for r in rows if r.lang == lang)
                for lang in ("en", "ru")
            )
        )

    def _trace(self, token: str) -> tuple[str | None, str | None]:
        word = token.lower()
        if word in self.english_stop_words:
            return None, "en"
        word = english_stem(word)
        if word.endswith(("'s", "’s")):
            word = word[:-2]
        if word in self.russian_stop_words:
            return None, "ru"
        return russian_stem(word), None

    def term(self, token: str) -> str | None:
        return self._trace(token)[0]

    def trace(self, token: Column | str) -> Column:
        """Return a ``(term, dropped_by)`` struct for a token.

        For a stop word, ``term`` is null and ``dropped_by`` is the language of the matching list.
        """

        def trace_tokens(words: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(map(self._trace, words), columns=["term", "dropped_by"])

        return pandas_udf(trace_tokens, record(term=TEXT, dropped_by=TEXT))(token)
