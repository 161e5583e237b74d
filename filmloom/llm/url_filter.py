"""Allow or block URLs by pattern rules, using only built-in Spark functions.

Each rule is indexed by the literal token in its pattern that is rarest among the URLs. An equi-join
on URL tokens finds the candidate rules, and only their regular expressions are evaluated.

Patterns use ad-blocker filter list syntax. They are matched against the URL without its scheme and
fragment, with the host lowercased and the rest unchanged:

- a leading ``||`` anchors to the start of the host or one of its labels, and ``|`` to either end;
- ``*`` matches any text, and ``^`` the end or one character other than an ASCII letter or digit;
- everything else is literal.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from filmloom.frames import create_literal_frame
from filmloom.scratch import materialize

# Gambling, adult, pharmaceutical, spam and advertising sites, and pages with no prose content.
BLOCKED_PATTERNS = (
    "||casino^",
    "||poker^",
    "||betting^",
    "||free-bets^",
    "||adult^",
    "||porn^",
    "||xxx^",
    "||cheap-pills^",
    "||viagra^",
    "||spam^",
    "||ads^",
    "||adserver^",
    "/wp-admin/",
    "/wp-login.php^",
    "/cgi-bin/",
    "^replytocom=",
    ".exe|",
    ".apk|",
)

SITE_PRIORITY = 1

# Fallback join key for rules with no complete literal token. Added to every URL's tokens.
_ANY_TOKEN = ""


def build_pattern_rules(
    spark: SparkSession,
    patterns: Iterable[str] = BLOCKED_PATTERNS,
    verdict: str = "block",
) -> DataFrame:
    """Build priority-0 rules from a small list of patterns, naming each rule after its pattern."""
    rows = [(pattern, pattern, verdict, 0) for pattern in patterns]
    return create_literal_frame(spark, ["rule", "pattern", "verdict", "priority"], rows)


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``(host, path, verdict)`` rows.

    Each rule matches the path prefix on the host and its subdomains. A null or empty path defaults
    to ``/``. Pattern metacharacters in a path are not escaped.
    """
    site = concat(lower("host"), coalesce(nullif("path", lit("")), lit("/")))
    return sites.select(
        site.alias("rule"),
        concat(lit("||"), site).alias("pattern"),
        "verdict",
        lit(SITE_PRIORITY).alias("priority"),
    )


def _parse_url(url: Column) -> dict[str, Column]:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    return {"host": host, "path": path, "address": concat(host, path, query)}


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = regexp_replace(body, r"[\\.+?()\[\]{}|$]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\z)"))
    body = regexp_replace(body, r"\*+", ".*")
    has_domain_anchor = pattern.startswith("||")
    has_start_anchor = pattern.startswith("|")
    prefix = when(has_domain_anchor, r"\A(?:[^/?]*\.)?").when(has_start_anchor, r"\A")
    return concat_ws("", lit("(?s)"), prefix, body, when(pattern.endswith("|"), r"\z"))


def _literal_tokens(pattern: Column) -> Column:
    """Extract the complete tokens that every matching URL must contain.

    Tokens next to a ``*`` or an unanchored end may be partial, so they are excluded.
    """
    token_regex = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^A-Za-z0-9*])"
    tokens = array_distinct(regexp_extract_all(pattern, lit(token_regex), 0))
    return when(size(tokens) > 0, tokens).otherwise(array(lit(_ANY_TOKEN)))


def _url_tokens(address: Column) -> Column:
    tokens = array_distinct(regexp_extract_all(address, lit("[A-Za-z0-9]+"), 0))
    return array_append(tokens, _ANY_TOKEN)


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and its least frequent ``token`` among the URLs."""
    valid_rules = (
        rules.filter("pattern != '' AND verdict IN ('allow', 'block')")
        .selectExpr(
            "rule", "pattern", "verdict", "coalesce(int(priority), 0) AS priority"
        )
        .distinct()
    )
    rule_tokens = materialize(
        valid_rules.withColumn("token", explode(_literal_tokens(col("pattern"))))
    )
    token_counts = url_tokens.groupBy("token").agg(count("*").alias("urls"))
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return materialize(
        rule_tokens.join(
            token_counts.join(rule_tokens, "token", "left_semi"), "token", "left"
        )
        .groupBy(*valid_rules.columns)
        .agg(F.min(sort_key)["token"].alias("token"))
        .withColumn("regex", _pattern_to_regex(col("pattern")))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow"
) -> DataFrame:
    """Classify each row's ``url`` and return ``(key, host, path, rule, priority, verdict)``.

    ``rules`` has the columns ``rule`` (a name), ``pattern``, ``verdict`` and ``priority``. The
    highest-priority match applies, with ties broken by longest pattern, then ``block`` over
    ``allow``, then the name that sorts last. Unmatched URLs get the ``default`` verdict. Rules with
    no pattern or a verdict other than ``allow`` or ``block`` are ignored. A null priority is 0.

    A URL that is null or lacks ``://`` gets an empty host and path. Every input row produces a
    result, including duplicates and rows with a null key. The rule index is materialized, and Spark
    broadcasts it only if it is small. Later shuffles are keyed by page to avoid skew from hot hosts
    or URLs.
    """
    parts = _parse_url(col("url"))
    urls = pages.select(
        col(key).alias("page"), *(part.alias(name) for name, part in parts.items())
    )
    tokens = urls.select(
        "page", "address", explode(_url_tokens(col("address"))).alias("token")
    )
    precedence = struct("priority", length("pattern"), "verdict", "rule")
    best_matches = (
        tokens.join(build_rule_index(rules, tokens), "token")
        .filter(regexp_like("address", col("regex")))
        .groupBy(
            col("page").alias("judged_page"), col("address").alias("judged_address")
        )
        .agg(F.max(precedence).alias("winner"))
    )
    join_condition = expr("page <=> judged_page AND address = judged_address")
    return urls.join(best_matches, join_condition, "left").select(
        col("page").alias(key),
        "host",
        "path",
        "winner.rule",
        "winner.priority",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
