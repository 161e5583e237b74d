"""Turn a table of search requests into a table of query terms.

A request is ``(request_id, kind, index_name, field, query_text, must)``. Its kind is one of:

- ``match``: matches any term of ``query_text`` in one top-level ``field``.
- ``multi_match``: like ``match`` across several movie fields; the highest unit score is used.
- ``fuzzy``: like ``multi_match``, with each term expanded to similarly spelt indexed terms.
- ``query_string``: matches plain text in all top-level movie fields, or an exact id or title.
- ``must``: every clause of ``must`` matches the document; clause scores are summed.
- ``nested``: one entry of a nested list satisfies every clause; such entries' scores are averaged.
- ``term``: ``query_text`` exactly equals an id or a name. These are looked up, not scored.

An invalid request returns no hits and does not affect the rest of the batch.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from filmloom.frames import quoted
from filmloom.functions.analysis import Analyzer
from filmloom.operators.indexing import TERM_KEY, postings
from filmloom.operators.units import Fields
from filmloom.schemas import TEXT_FIELDS
from filmloom.scratch import materialize_with_metric

SCORED_KINDS = ("match", "multi_match", "fuzzy", "query_string", "must", "nested")
MULTI_MATCH_FIELDS = (
    "actors_names",
    "writers_names",
    "title",
    "description",
    "genre.name",
)
TOP_LEVEL_FIELDS = tuple(field for field in TEXT_FIELDS["movies"] if "." not in field)

_CLAUSE_COLUMNS = ["request_id", "kind", "clauses", "clause_no"]
_FIELD_PATH = "index_name || '/' || field"


class AnalysedRequests(NamedTuple):
    """Query terms, one row per clause, field and term, and the fields they search.

    Only those fields need indexing. ``weight`` is the term's frequency in its clause, and
    ``clauses`` is the number of clauses that must match for the request.
    """

    terms: DataFrame
    fields: Fields


def get_scored_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that need scoring, each with its target collection and clauses."""
    return requests.filter(f"kind IN ({quoted(SCORED_KINDS)})").selectExpr(
        "request_id",
        "kind",
        "if(kind IN ('match', 'must', 'nested'), index_name, 'movies') AS index_name",
        "if(kind IN ('must', 'nested'), must, array(struct(field, query_text))) AS must",
    )


def _explode_clauses(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per clause and declared text field that it may search."""
    valid_paths = [
        f"{name}/{field}" for name, fields in TEXT_FIELDS.items() for field in fields
    ]
    return (
        get_scored_requests(requests)
        .selectExpr(
            "*", "size(must) AS clauses", "posexplode(must) AS (clause_no, clause)"
        )
        .selectExpr(
            *_CLAUSE_COLUMNS,
            "index_name",
            f"""explode(CASE
                WHEN kind IN ('multi_match', 'fuzzy') THEN array({quoted(MULTI_MATCH_FIELDS)})
                WHEN kind = 'query_string' THEN array({quoted(TOP_LEVEL_FIELDS)})
                WHEN contains(clause.field, '.') = (kind = 'nested') THEN array(clause.field)
            END) AS field""",
            "clause.query_text",
        )
        .filter(f"{_FIELD_PATH} IN ({quoted(valid_paths)})")
    )


def analyse_requests(requests: DataFrame, analyzer: Analyzer) -> AnalysedRequests:
    """Analyse the query text of scored requests in the same way as document text."""
    terms = postings(_explode_clauses(requests), analyzer, "query_text")
    materialized_terms, field_paths = materialize_with_metric(
        terms.selectExpr(*_CLAUSE_COLUMNS, *TERM_KEY, "double(tf) AS weight"),
        f"collect_set({_FIELD_PATH})",
    )
    fields: dict[str, list[str]] = {}
    for index_name, field in sorted(path.split("/") for path in field_paths):
        fields.setdefault(index_name, []).append(field)
    return AnalysedRequests(materialized_terms, fields)
