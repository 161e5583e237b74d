"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Detectors run on both the original and the normalised text. Normalisation maps homoglyphs to ASCII,
then applies transducers that strip invisible characters and decode spelled-out digits and "at" and
"dot" obfuscations. Each transducer records its edits, so a span in the normalised text maps back to
exactly the source characters that produced it.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache, partial
from operator import itemgetter
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from filmloom.llm.blocks import apply_text_kernel
from filmloom.llm.corpus import filter_with_doc_id

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek homoglyphs and their Latin equivalents.
_CONFUSABLES = "аеорсухіјѕАВЕКМНОРСТХ" + "οανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ"
_LATIN_EQUIVALENTS = "aeopcyxijsABEKMHOPCTX" + "oavABEZHIKMNOPTYX"
_DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_WORD = "|".join(_DIGIT_WORDS)
_BRACKETED = r" ?[\[({<] ?(?ai:%s) ?[\])}>] ?"
_DOT = _BRACKETED % r"dot|\." + r"| (?<=\w )(?ai:dot) (?=\w)"
# A bare "at" is ordinary prose unless an obfuscated dot follows in the domain.
_AT = (
    _BRACKETED % "at|@"
    + rf"| (?<=\w )(?:@ (?=\w)|(?ai:at) (?=[\w.-]{{1,253}}+(?:{_DOT})))"
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


class Span(NamedTuple):
    """An identifier's location in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


class _Transducer(NamedTuple):
    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
        """Return the rewritten text and the output span and source span of each edit."""
        edits = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.output(match)
            start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
            edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


_TRANSDUCERS = (
    _Transducer(
        re.compile("[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+"),
        lambda _: "",
    ),
    _Transducer(
        re.compile(rf"\b((?ai:{_DIGIT_WORD}))\b(?:[ -](?=(?ai:{_DIGIT_WORD})\b))?"),
        lambda match: str(_DIGIT_WORDS.index(match[1].lower())),
    ),
    _Transducer(re.compile(r"\b(?ai:plus) ?(?=[0-9])"), lambda _: "+"),
    _Transducer(re.compile(_AT), lambda _: "@"),
    _Transducer(re.compile(_DOT), lambda _: "."),
)


@cache
def _build_homoglyph_map() -> dict[int, str]:
    """Map code points to ASCII equivalents by Unicode properties or visual similarity."""
    homoglyphs = dict(zip(map(ord, _CONFUSABLES), _LATIN_EQUIVALENTS))
    for character in map(chr, range(0x80, 0x20000)):
        normalised = unicodedata.normalize("NFKC", character)
        if character.isdecimal():
            normalised = str(unicodedata.decimal(character))
        elif unicodedata.category(character) == "Pd":
            normalised = "-"
        if len(normalised) == 1 and normalised.isascii():
            homoglyphs[ord(character)] = normalised
    return homoglyphs


def _source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at ``position`` in a transducer's output back to its source span."""
    num_prior_edits = bisect_right(edits, position, key=itemgetter(0))
    _, end, source_start, source_end = (
        edits[num_prior_edits - 1] if num_prior_edits else (0, 0, 0, 0)
    )
    if position < end:
        return source_start, source_end
    return source_end + position - end, source_end + position - end + 1


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(text: str) -> bool:
    reversed_digits = _extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _detect_identifiers(text: str) -> Iterator[Span]:
    """Yield the valid leftmost, non-overlapping matches of each kind in linear time."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield Span("email", start, domain.end())
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_spans(text: str, homoglyphs: dict[int, str]) -> list[Span]:
    spans = {span[:3]: span for span in _detect_identifiers(text)}
    normalised = text.translate(homoglyphs)
    edit_history = []
    for transducer in _TRANSDUCERS:
        normalised, edits = transducer.rewrite(normalised)
        edit_history.append(edits)
    if normalised != text:
        for kind, start, end, _ in _detect_identifiers(normalised):
            for edits in reversed(edit_history):
                start = _source_span(edits, start)[0]
                end = _source_span(edits, end - 1)[1]
            spans.setdefault((kind, start, end), Span(kind, start, end, disguised=True))
    return sorted(spans.values(), key=lambda span: (KINDS.index(span.kind), span))


def _redact(text: str, homoglyphs: dict[int, str]) -> str:
    parts, cursor = [], 0
    for span in sorted(
        _find_spans(text, homoglyphs), key=lambda span: (span.start, -span.end)
    ):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_spans_batch(texts: pa.Array, homoglyphs: dict[int, str]) -> pa.Array:
    return pa.array(
        [_find_spans(text, homoglyphs) for text in texts.to_pylist()],
        pa.list_(_SPAN_TYPE),
    )


def _redact_batch(texts: pa.Array, homoglyphs: dict[int, str]) -> pa.Array:
    return pa.array(
        [_redact(text, homoglyphs) for text in texts.to_pylist()], texts.type
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, spans)`` with one `Span` per identifier, sorted by kind and then start.

    Detects email addresses, IPv4 addresses, card numbers of 16 to 19 digits that pass the Luhn
    check, and phone numbers of 8 to 15 digits after a plus sign. A span is ``disguised`` if it is
    found only after normalisation. Spans found in the original text are always kept, so spans may
    overlap. Null or empty text has no spans. No shuffle is required.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    spans = apply_text_kernel(
        partial(_find_spans_batch, homoglyphs=_build_homoglyph_map()),
        return_type,
        "text",
    )
    return filter_with_doc_id(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the placeholder of the earliest span (the longest on a tie). All rows
    are kept, other characters and columns are unchanged, and null text stays null.
    """
    redacted = apply_text_kernel(
        partial(_redact_batch, homoglyphs=_build_homoglyph_map()), "string", "text"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))
