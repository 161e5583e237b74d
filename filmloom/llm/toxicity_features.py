"""Dense features for toxicity scoring, derived only from the document text."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from filmloom.llm.blocks import sizes_to_offsets, to_feature_vectors, apply_text_kernel
from filmloom.llm.words import Words, strings_from_buffer, to_utf8_buffer

# A lexicon entry matches a term exactly, or by prefix if it ends in ``*``.
Lexicon = Sequence[str]

# Common English insults, profanity and violent terms.
SEED_LEXICONS = {
    "insults": """
        clown* coward* creep cretin* disgusting dumb fool fools freak idiot* imbecile* jerk* liar*
        loser* moron* pathetic scum* stupid* trash ugly useless vermin worthless
    """.split(),
    "profanity": "asshole* bastard* bitch* bullshit crap damn* fuck* piss* shit*".split(),
    "violence": "choke hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours youre yourself u ur du dich dir dein deine tu toi vous votre tú usted eres
""".split()

_NEARBY_WORDS = 4
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_REPEATED_LETTER_PATTERN = "|".join(
    f"{letter}{{3}}" for letter in "abcdefghijklmnopqrstuvwxyz"
)

# Each word shape yields one feature: the fraction of words that match it.
_WORD_SHAPES = {
    "all capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "exclaimed": "!",
    "asked": r"\?",
    "piled punctuation": r"[!?*#$%&]{2}",
    "signs among letters": r"\pL[0-9@$!*#]+\pL",
    "spelled apart": r"^(?:\pL[._-]){2,}\pL",
    "stretched": f"(?i){_REPEATED_LETTER_PATTERN}",
}


def lexicon_pattern(lexicon: Lexicon) -> str:
    """Build a regex that matches a lexicon's terms. An empty lexicon matches nothing."""
    entries = [
        re.escape(entry.rstrip("*")) + "$" * (not entry.endswith("*"))
        for entry in lexicon
    ]
    return f"^(?:{'|'.join(entries)})" if entries else r"[^\s\S]"


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise words to lowercase letters, undoing obfuscation like ``1d10t`` or ``i.d.i.o.t``."""
    data, offsets = to_utf8_buffer(
        pc.utf8_rtrim(
            pc.utf8_ltrim(pc.utf8_lower(words), _EDGE_PUNCTUATION),
            _EDGE_PUNCTUATION + "$",
        )
    )
    terms = strings_from_buffer(data.translate(_LEETSPEAK_TABLE), offsets)
    is_noisy = pc.match_substring_regex(terms, rf"\PL|{_REPEATED_LETTER_PATTERN}")
    cleaned = [
        re.sub(r"[\W\d_]|(.)\1{2,}", r"\1", term)
        for term in terms.filter(is_noisy).to_pylist()
    ]
    return pc.replace_with_mask(terms, is_noisy, pa.array(cleaned, pa.string()))


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    return pa.ListArray.from_arrays(
        words.bounds.astype(np.int32),
        _normalise_words(words.vocabulary).take(words.ids),
    )


def extract_terms(text: Column | str) -> Column:
    """Split a text into normalised terms for lexicon matching."""
    return apply_text_kernel(_extract_term_lists, "array<string>", text)


def _near(
    words: Words, target_mask: np.ndarray, context_mask: np.ndarray
) -> np.ndarray:
    """Count, per text, the target words within ``_NEARBY_WORDS`` words of a context word."""
    positions = np.flatnonzero(target_mask)
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = np.maximum(positions - _NEARBY_WORDS, words.bounds[doc_indices])
    ends = np.minimum(positions + _NEARBY_WORDS + 1, words.bounds[doc_indices + 1])
    context_cumsum = sizes_to_offsets(context_mask)
    return np.bincount(
        doc_indices[context_cumsum[ends] > context_cumsum[starts]],
        minlength=len(words.counts),
    )


def _feature_columns(words: Words, lexicons: Sequence[Lexicon]) -> Iterator[np.ndarray]:
    terms = _normalise_words(words.vocabulary)
    n_words = np.maximum(words.counts, 1)
    yield words.counts

    is_abusive = np.zeros(len(words), bool)
    for lexicon in lexicons:
        in_lexicon = words.lookup(
            pc.match_substring_regex(terms, lexicon_pattern(lexicon))
        )
        is_abusive |= in_lexicon
        cumulative_matches = words.sums(is_abusive)
        yield from (
            words.sums(in_lexicon) / n_words,
            cumulative_matches / n_words,
            cumulative_matches,
        )

    is_second_person = words.lookup(pc.is_in(terms, pa.array(SECOND_PERSON)))
    yield words.sums(is_second_person) / n_words
    yield _near(words, is_abusive, is_second_person) / n_words
    for shape in _WORD_SHAPES.values():
        yield words.sums(
            words.lookup(pc.match_substring_regex(words.vocabulary, shape))
        ) / n_words


def feature_matrix(texts: pa.Array, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Compute `toxicity_features` for a block of texts, one row per text. Runs on executors."""
    return np.column_stack(list(_feature_columns(Words(texts), lexicons))).astype(
        np.float32
    )


def _extract_features(texts: pa.Array, lexicons: Sequence[Lexicon]) -> pa.Array:
    return to_feature_vectors(feature_matrix(texts, lexicons).T)


def toxicity_features(text: Column | str, lexicons: Sequence[Lexicon]) -> Column:
    """Return an ``array<float>`` feature vector per text, all zeros if the text has no words.

    The features are the word count; for each lexicon, its match density and the density and count
    of words matching it or any earlier lexicon; the density of second-person words, and of lexicon
    matches near one; and the fractions of words with all caps, heavy punctuation or signs of
    obfuscation.
    """
    return apply_text_kernel(
        partial(_extract_features, lexicons=lexicons), "array<float>", text
    )
