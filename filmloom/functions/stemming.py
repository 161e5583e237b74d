"""Suffix-stripping stemmers for a single lower-cased word.

English follows M. F. Porter, "An algorithm for suffix stripping" (1980), and Russian follows the
Snowball rules. The suffix tables below come from those specifications.
"""

import re

# Suffix replacements for Porter's steps 2, 3 and 4.
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

# The steps in order, as (suffixes sorted longest first, replacements, minimum stem measure).
_SUFFIX_STEPS = [
    (tuple(sorted(rules, key=len, reverse=True)), rules, min_measure)
    for rules, min_measure in (
        (_DOUBLE_SUFFIXES, 1),
        (_DERIVED_SUFFIXES, 1),
        (_FINAL_SUFFIXES, 2),
    )
]


def _consonant_vowel_pattern(word: str) -> str:
    """Map each letter to c (consonant) or v (vowel); y is a vowel after a consonant."""
    pattern, is_vowel = [], True
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and not is_vowel)
        pattern.append("v" if is_vowel else "c")
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    """Check for a one-syllable stem with a cvc ending, like "hop", where a silent e matters."""
    pattern = _consonant_vowel_pattern(stem)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and stem[-1] not in "wxy"
    )


def _strip_inflection(word: str) -> str:
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")

    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if stem[-2:] == stem[-1] * 2 and _consonant_vowel_pattern(stem).endswith("c"):
        return stem if stem[-1] in "lsz" else stem[:-1]
    return stem + "e" if _is_short(stem) else stem


def _replace_suffixes(word: str) -> str:
    """Apply steps 2-4. Each tries only the longest matching suffix, even if its stem is too short."""
    for suffixes, replacements, min_measure in _SUFFIX_STEPS:
        if word.endswith(suffixes):
            suffix = next(filter(word.endswith, suffixes))
            stem = word.removesuffix(suffix)
            if (suffix != "ion" or stem.endswith(("s", "t"))) and _measure(
                stem
            ) >= min_measure:
                word = stem + replacements[suffix]
    return word


def english_stem(word: str) -> str:
    """Porter-stem a word longer than two characters. Characters outside a-z count as consonants."""
    if len(word) <= 2 or not "a" <= word[-1] <= "z":
        return word
    word = _strip_inflection(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffixes(word)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _build_suffix_pattern(suffixes: str, after_a_or_ya: str = "") -> str:
    """Build a regex that matches the longest of the given suffixes against a reversed word."""
    lookaheads = dict.fromkeys(suffixes.split(), "") | dict.fromkeys(
        after_a_or_ya.split(), "(?=[ая])"
    )
    longest_first = sorted(lookaheads, key=len, reverse=True)
    return (
        "(?:"
        + "|".join(suffix[::-1] + lookaheads[suffix] for suffix in longest_first)
        + ")"
    )


# Snowball's Russian suffix classes.
_GERUND = _build_suffix_pattern(
    "ив ивши ившись ыв ывши ывшись", after_a_or_ya="в вши вшись"
)
_ADJECTIVE = _build_suffix_pattern(
    "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
)
_PARTICIPLE = _build_suffix_pattern("ивш ывш ующ", after_a_or_ya="ем нн вш ющ щ")
_REFLEXIVE = _build_suffix_pattern("ся сь")
_VERB = _build_suffix_pattern(
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить"
    " ыть ишь ую ю",
    after_a_or_ya="ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
)
_NOUN = _build_suffix_pattern(
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь"
    " ию ью ю ия ья я"
)

_INFLECTION = re.compile(
    f"(?:{_GERUND}|{_REFLEXIVE}?(?:{_ADJECTIVE}{_PARTICIPLE}?|{_VERB}|{_NOUN})?)и?"
)
_VOWEL = re.compile("[аеиоуыэюя]")
_VOWEL_THEN_OTHER = re.compile("[аеиоуыэюя][^аеиоуыэюя]")


def russian_stem(word: str) -> str:
    """Return the Snowball Russian stem, treating ё as е. Strips only after the first vowel."""
    word = word.replace("ё", "е")
    if word.isascii() or not (first_vowel := _VOWEL.search(word)):
        return word
    head = word[: first_vowel.end()]
    tail = word[first_vowel.end() :]
    tail = tail[: len(tail) - _INFLECTION.match(tail[::-1]).end()]

    if tail.endswith(("ост", "ость")):
        root = tail[: tail.rindex("ост")]
        if len(_VOWEL_THEN_OTHER.findall(head + root)) >= 2:
            tail = root
    if tail.endswith("ь"):
        return head + tail[:-1]
    if tail.endswith(("ейш", "ейше")):
        tail = tail[: tail.rindex("ейш")]
    return head + (tail[:-1] if tail.endswith("нн") else tail)
