"""Tests for URL filtering. All hosts in this file are fictional."""

import random
import re

from filmloom.llm import queries
from filmloom.llm.url_filter import classify_urls, build_pattern_rules, build_rule_index
from tests.llm.support import with_clashing_columns
from tests.support import frame, values

RULES_SCHEMA = "rule string, pattern string, verdict string, priority int"

VERDICT_CASES = [
    (
        "http://a.example.net/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://EXAMPLE.Net/en/", "example.net", "/en/", "example.net/en/", "allow"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://counterexample.net/en/", "counterexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net?/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://magnet/", "magnet", "/", None, "allow"),
    ("http://a.com/b.net/?u=http://c.net/", "a.com", "/b.net/", None, "allow"),
    ("http://m.example.com/de/5", "m.example.com", "/de/5", "example.com/de/", "block"),
    ("x?y://É\n.Org/fr/\n", "É\n.org", "/fr/\n", "org/fr/", "allow"),
    (
        "http://spam-farm.example.org/fr/",
        "spam-farm.example.org",
        "/fr/",
        "org/fr/",
        "allow",
    ),
    (
        "http://spam-farm.example.org/es/",
        "spam-farm.example.org",
        "/es/",
        None,
        "block",
    ),
    ("http://spamalot.example.org/es/", "spamalot.example.org", "/es/", None, "allow"),
    ("http://a.net/" + "x/" * 50_000, "a.net", "/" + "x/" * 50_000, "net/", "block"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, data):
    return with_clashing_columns(frame(spark, "page_id long, url string", data))


def reference_pattern_match(pattern, address):
    """Match a pattern by brute force, without tokenizing it or converting it to a regex."""
    if pattern.startswith("||"):
        host = re.split("[/?]", address)[0]
        offsets, pattern = {0} | {
            n + 1 for n, c in enumerate(host) if c == "."
        }, pattern[2:]
    elif pattern.startswith("|"):
        offsets, pattern = {0}, pattern[1:]
    else:
        offsets = set(range(len(address) + 1))
    for char in pattern.removesuffix("|"):
        if char == "*":
            offsets = set(range(min(offsets), len(address) + 1)) if offsets else offsets
        elif char == "^":
            offsets = {
                min(n + 1, len(address))
                for n in offsets
                if not address[n : n + 1].isalnum()
            }
        else:
            offsets = {n + 1 for n in offsets if address[n : n + 1] == char}
    return len(address) in offsets if pattern.endswith("|") else bool(offsets)


def test_site_and_pattern_rules_return_expected_verdicts(spark, tmp_path):
    data = [(n, url) for n, (url, *_) in enumerate(VERDICT_CASES)]
    pages(spark, data).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.url_verdicts(spark, str(tmp_path)).drop("pattern")
    assert values(result_df) == [
        (n, *expected) for n, (_, *expected) in enumerate(VERDICT_CASES)
    ]


def test_indexed_classification_matches_brute_force(scattered):
    rng = random.Random(9)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(2, max_parts)))

    literals = ["a", "b", "ab", ".", "/", "?", "-", "$", "\\", "("]
    addresses = [random_string(literals, 9) for _ in range(400)]
    patterns = {
        rng.choice(["", "|", "||"])
        + random_string([*literals, "*", "^"], 5)
        + rng.choice(["", "|"])
        for _ in range(120)
    }
    rules = [
        (p, p, rng.choice(["allow", "block"]), rng.randrange(2))
        for p in sorted(patterns)
    ]
    expected = []
    for page_id, address in enumerate(addresses):
        matches = [
            (priority, len(p), verdict, p)
            for _, p, verdict, priority in rules
            if reference_pattern_match(p, address)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, "allow", None))[2:]))
    urls_df = pages(scattered, enumerate(f"http://{address}" for address in addresses))
    result_df = classify_urls(urls_df, frame(scattered, RULES_SCHEMA, rules))
    assert values(result_df, "page_id", "verdict", "rule") == expected


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    tokens_df = frame(
        spark, "token string", [("example",)] * 5 + [("com",)] * 3 + [("de",)]
    )
    rules_df = build_pattern_rules(
        spark, ["||example.com/de/", "||example.com/de", "/unseen*/com/", "part*"]
    )
    assert values(build_rule_index(rules_df, tokens_df), "pattern", "token") == [
        ("/unseen*/com/", "com"),
        ("part*", ""),
        ("||example.com/de", "com"),
        ("||example.com/de/", "de"),
    ]


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    valid_rule = ("r", "||a^", "block", None)
    rules_df = frame(
        spark,
        RULES_SCHEMA,
        [valid_rule, valid_rule, ("s", None, "allow", 9), ("t", "*", None, 9)],
    )
    urls_df = pages(spark, [(1, "h://a"), (1, "h://a"), (1, "h://b"), (None, "h://a")])
    assert values(classify_urls(urls_df, rules_df), "page_id", "verdict") == [
        (None, "block"),
        (1, "allow"),
        (1, "block"),
        (1, "block"),
    ]
    assert (
        values(classify_urls(urls_df, rules_df.limit(0), default="block"), "verdict")
        == ["block"] * 4
    )
    assert values(classify_urls(pages(spark, []), rules_df)) == []


def test_plan_avoids_python_udfs_cross_joins_and_html_column(spark, tiny_dir, capsys):
    queries.url_verdicts(spark, tiny_dir).explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|html", capsys.readouterr().out
    )
