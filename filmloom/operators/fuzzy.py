"""Match misspelt query terms to indexed terms by edit distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, explode, expr

from filmloom.frames import quoted
from filmloom.functions.edits import bounded_edit_distance
from filmloom.operators.indexing import FIELD_KEY, TERM_KEY
from filmloom.operators.ordering import top_per_group
from filmloom.operators.requests import MULTI_MATCH_FIELDS
from filmloom.scratch import materialize

# Maximum expansions per fuzzy query term and field. The closest terms are kept.
MAX_EXPANSIONS = 50

# Prefix length, in code points, used to build join keys. Candidates are then compared in full.
_JOIN_KEY_LENGTH = 7

_ALLOWED_EDITS = "CASE WHEN length(query_term) <= 2 THEN 0 WHEN length(query_term) <= 5 THEN 1 ELSE 2 END"


def _with_deletion_keys(terms: DataFrame, term_col: str) -> DataFrame:
    """Explode each row into join keys formed by deleting up to two code points from its prefix."""
    return (
        terms.selectExpr("*", f"left({term_col}, {_JOIN_KEY_LENGTH}) AS head")
        .selectExpr("*", "explode(sequence(0, length(head))) AS second")
        .selectExpr("*", "explode(sequence(0, greatest(second - 1, 0))) AS first")
        .selectExpr(
            *terms.columns,
            "left(head, first - 1) || substr(head, first + 1, second - first - 1)"
            " || substr(head, second + 1) AS key",
        )
    )


def find_fuzzy_matches(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``vocabulary`` rows within the allowed ``edits`` of each ``query_term``.

    Terms of one or two code points allow no edits, three to five allow one, and longer terms two.
    Terms within two edits have equal prefixes after at most two deletions from each, so joining
    on deletion keys misses no matches and its cost is independent of term length.
    """
    query_terms = query_terms.selectExpr(*FIELD_KEY, "term AS query_term").distinct()
    length_bounds = (
        f"length(query_term) - {_ALLOWED_EDITS}, length(query_term) + {_ALLOWED_EDITS}"
    )
    lengths = query_terms.selectExpr(
        f"explode(sequence({length_bounds})) AS size"
    ).distinct()
    candidates = vocabulary.join(lengths, expr("length(term) = size"), "left_semi")
    return (
        _with_deletion_keys(candidates, "term")
        .join(_with_deletion_keys(query_terms, "query_term"), [*FIELD_KEY, "key"])
        .filter(f"abs(length(term) - length(query_term)) <= {_ALLOWED_EDITS}")
        .drop("key")
        .distinct()
        # Using explode keeps Spark from recomputing the distance in the filter.
        .withColumn(
            "edits", explode(array(bounded_edit_distance("query_term", "term")))
        )
        .filter(f"edits <= {_ALLOWED_EDITS}")
    )


def get_fuzzy_expansions(
    terms: DataFrame, vocabulary: DataFrame, limit: int = MAX_EXPANSIONS
) -> DataFrame:
    """Pair each ``query_term`` of a fuzzy request with every indexed ``term`` it expands to."""
    fuzzy_terms = terms.filter("kind = 'fuzzy'")
    join_keys = [*FIELD_KEY, "query_term"]
    searchable_terms = vocabulary.filter(f"field IN ({quoted(MULTI_MATCH_FIELDS)})")
    matches = find_fuzzy_matches(fuzzy_terms, searchable_terms.select(TERM_KEY))
    top_matches = top_per_group(
        matches, join_keys, ["edits", "term"], limit, "rank"
    ).selectExpr(
        *join_keys,
        "term",
        "edits",
        "1 - edits / least(length(term), length(query_term)) AS closeness",
    )
    return fuzzy_terms.withColumnRenamed("term", "query_term").join(
        top_matches, join_keys
    )


def expand_fuzzy_terms(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the terms of fuzzy requests with weighted matches from `get_fuzzy_expansions`."""
    expanded = get_fuzzy_expansions(terms, vocabulary).withColumn(
        "weight", expr("weight * closeness")
    )
    return materialize(
        terms.filter("kind != 'fuzzy'").union(expanded.select(terms.columns))
    )


def suggest_corrections(terms: DataFrame, term_stats: DataFrame) -> DataFrame:
    """Return ``(request_id, query_term, suggestion, edits, df)`` for terms with no exact match.

    The suggestion is the closest term in the fields that the request searches. Ties go to the
    term with the highest document frequency (``df``).
    """
    query_terms = terms.selectExpr(
        "request_id", *FIELD_KEY, "term AS query_term"
    ).distinct()
    candidates = (
        query_terms.join(
            find_fuzzy_matches(terms, term_stats.select(*TERM_KEY, "df")),
            [*FIELD_KEY, "query_term"],
        )
        .groupBy("request_id", "query_term", expr("term AS suggestion"), "edits")
        .agg(expr("sum(df) AS df"))
    )
    order_by = ["edits", desc("df"), "suggestion"]
    top_matches = top_per_group(
        candidates, ["request_id", "query_term"], order_by, 1, "rank"
    )
    return top_matches.filter("edits > 0").drop("rank")
