"""Tests for tokenization, stemming and the order of analyzer steps."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmloom.functions import analysis
from filmloom.functions.analysis import Analyzer, tokens
from filmloom.functions.stemming import english_stem, russian_stem
from tests.support import by_id, frame

# Expected word:stem pairs, grouped by Porter stemmer step.
ENGLISH_STEM_CASES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat
    feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat
    troubled:troubl sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz
    failing:fail filing:file happy:happi sky:sky
    relational:relat conditional:condit rational:ration digitizer:digit operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous sensibiliti:sensibl
    triplicate:triplic formative:form formalize:formal electrical:electr goodness:good
    revival:reviv allowance:allow airliner:airlin replacement:replac adjustment:adjust
    adoption:adopt communism:commun effective:effect bowdlerize:bowdler
    probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil is:is 3.14:3.14 cafés:café sheriff's:sheriff'
"""

RUSSIAN_STEM_CASES = """
    войны:войн вагоне:вагон важная:важн важнейшие:важн важности:важност валялся:валя
    прочитавши:прочита умывшись:ум бегающий:бега длинный:длин тёмная:темн ёлки:елк мир:мир
    возможность:возможн солдаты:солдат историями:истор день:ден вздрогнув:вздрогнув
"""


def _pairs(text):
    return [tuple(pair.split(":")) for pair in text.split()]


def test_english_stems():
    assert [
        (word, english_stem(word)) for word, _ in _pairs(ENGLISH_STEM_CASES)
    ] == _pairs(ENGLISH_STEM_CASES)


def test_russian_stems():
    assert [
        (word, russian_stem(word)) for word, _ in _pairs(RUSSIAN_STEM_CASES)
    ] == _pairs(RUSSIAN_STEM_CASES)


@given(st.text("aeiysdgnlbtz'ёяивсьн", min_size=1, max_size=12))
def test_stems_are_never_empty_or_longer_than_input(word):
    for stem in (english_stem(word), russian_stem(word)):
        assert 0 < len(stem) <= len(word)


def _apply_to_texts(spark, column_fn, texts):
    input_df = frame(spark, "id int, text string", enumerate(texts))
    result_df = input_df.withColumn("out", column_fn("text"))
    rows_by_id = by_id(result_df)
    return [rows_by_id[i]["out"] for i in range(len(texts))]


def test_token_boundaries(spark):
    expected = {
        "N//A sci-fi": ["n", "a", "sci", "fi"],
        "U.S.A. don't 'quoted' a..b": ["u.s.a", "don't", "quoted", "a", "b"],
        "3.14 1,000;5 a,b x9.y 7.z": ["3.14", "1,000;5", "a", "b", "x9", "y", "7", "z"],
        "snake_case Café’s Ёж \U0001f3ac": ["snake_case", "café’s", "ёж"],
        "a" * 100_000: ["a" * 100_000],
        "a1" * 50_000: ["a1" * 50_000],
        "": [],
        None: None,
    }
    assert _apply_to_texts(spark, tokens, list(expected)) == list(expected.values())


def test_stop_words_are_removed_before_stemming_per_language(spark):
    analyzer = Analyzer(frozenset({"the", "camp"}), frozenset({"и", "войн", "star"}))
    text = "The camp Camping и войны STARS"
    assert _apply_to_texts(spark, analyzer.terms, [text, None, "the"]) == [
        ["camp", "войн"],
        [],
        [],
    ]


def test_term_counts_aggregates_tokens_with_same_stem(spark):
    analyzer = Analyzer(frozenset({"a"}))
    counts = _apply_to_texts(
        spark, analyzer.term_counts, [None, "Stars a star, camp", ""]
    )
    assert counts == [
        [],
        [dict(term="camp", tf=1, dl=3), dict(term="star", tf=2, dl=3)],
        [],
    ]


def test_rejects_stop_word_list_over_limit(spark, monkeypatch):
    monkeypatch.setattr(analysis, "MAX_STOP_WORDS", 1)
    with pytest.raises(ValueError, match="at most 1 stop words"):
        Analyzer.from_table(
            frame(spark, "word string, lang string", [("a", "en"), ("b", "en")])
        )
