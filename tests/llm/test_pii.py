"""All addresses and numbers in this file are synthetic test data."""

import random
import re
from hashlib import sha256

from filmloom.llm import queries
from filmloom.llm.pii import find_personal_data, redact_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import by_id, table, values

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(AT)mail.example.org"),
    ("email", "jo dot doe at example dot org"),
    ("email", "jo @ example{.}org"),
    ("email", "j\u043e\uff20ex\u0430mple.\u043erg"),
    ("email", "jo\u200b@exam\u00adple.org"),
    ("ip", "one nine two dot zero dot two dot Seven"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "𝟏𝟗𝟐．０．２．７"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "٤١١١\u00a0١١١١\u2013١١١١ ١١١١"),
    ("phone", "plus one (555) five five five zero one zero zer\u043e"),
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        doubled = [
            d * (1 + position % 2) for position, d in enumerate(reversed(digits))
        ]
        return (
            16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        )
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def spans(spark, texts):
    rows_by_id = by_id(find_personal_data(documents(spark, enumerate(texts))), "doc_id")
    return [
        [tuple(span.values()) for span in rows_by_id[n]["spans"]]
        for n in range(len(texts))
    ]


def test_unobfuscated_spans_match_regex_reference_on_random_texts(spark):
    rng = random.Random(5)
    parts = [
        *"@@..  -+_(é😀",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "7.7.",
        "+1 555",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(5000)]
    expected = [reference_spans(text) for text in texts]
    assert {kind for doc_spans in expected for kind, *_ in doc_spans} == PATTERNS.keys()
    assert [
        [s[:3] for s in doc_spans if not s[3]] for doc_spans in spans(spark, texts)
    ] == expected


def test_obfuscated_pii_spans_map_to_original_offsets(scattered):
    prefix = "😀 one\u200b [at] two, "
    texts = [f"{prefix}{obfuscated}; and more" for _, obfuscated in OBFUSCATED_PII]
    assert spans(scattered, texts) == [
        [(kind, len(prefix), len(prefix + obfuscated), True)]
        for kind, obfuscated in OBFUSCATED_PII
    ]
    standalone_spans = spans(
        scattered, [obfuscated for _, obfuscated in OBFUSCATED_PII]
    )
    assert standalone_spans == [
        [(kind, 0, len(obfuscated), True)] for kind, obfuscated in OBFUSCATED_PII
    ]


def test_detects_all_email_obfuscations_in_text_without_digits(spark):
    def wrap_in_brackets(*separators):
        templates = ("[%s]", " (%s) ", "{ %s }", " <%s>")
        return [
            template % separator for template in templates for separator in separators
        ]

    at_variants = ["@", " @ ", " at ", " AT ", *wrap_in_brackets("at", "AT", "@")]
    dot_variants = [" dot ", " DOT ", *wrap_in_brackets("dot", "DOT", ".")]
    addresses = [
        f"john{at}example{dot}com" for at in at_variants for dot in dot_variants
    ]
    texts = [f"Ask {address}, please" for address in addresses]
    assert spans(spark, texts) == [
        [("email", 4, 4 + len(address), True)] for address in addresses
    ]
    redacted_df = redact_personal_data(documents(spark, enumerate(texts)))
    assert values(redacted_df, "text") == ["Ask [EMAIL], please"] * len(texts)


def test_no_false_positives_in_prose_or_edge_case_texts(spark):
    prose = [
        "We met at noon. Look at example.org at one or two.",
        "A dot plus one dot: version 2.0.",
    ]
    long_runs = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "@a.b " * 50_000,
        " " * 300_000 + "1",
        "1." * 3,
    ]
    assert not any(spans(spark, prose + long_runs + EDGE_CASE_TEXTS))


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    input_rows = [
        (1, "é jo@192.0.2.7, +1 (555) 555-0100\nor jo [at] example [dot] org."),
        (2, "untouched 12"),
        (2, "untouched 12"),
        (None, None),
    ]
    docs = documents(spark, input_rows)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert values(redacted_df, "doc_id", "text") == [
        (None, None),
        (1, "é [EMAIL], [PHONE]\nor [EMAIL]."),
        *input_rows[1:3],
    ]


def test_empty_input_returns_no_rows(spark):
    assert spans(spark, []) == values(redact_personal_data(documents(spark, []))) == []


def test_personal_data_query_matches_regex_reference(spark, medium_dir):
    expected = []
    for row in table(medium_dir, "documents"):
        doc_spans = reference_spans(row["text"])
        serialised = ",".join(":".join(map(str, span)) for span in doc_spans)
        counts = [sum(span[0] == kind for span in doc_spans) for kind in PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    assert values(queries.personal_data(spark, medium_dir)) == sorted(expected)
