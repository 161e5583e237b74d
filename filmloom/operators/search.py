"""Match and rank a batch of search requests with joins against the term index."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from filmloom.frames import union_all
from filmloom.functions import bm25
from filmloom.functions.analysis import Analyzer
from filmloom.operators.documents import Collections
from filmloom.operators.fuzzy import expand_fuzzy_terms
from filmloom.operators.indexing import FIELD_KEY, TERM_KEY, TermIndex
from filmloom.operators.ordering import top_per_group
from filmloom.operators.requests import analyse_requests, get_scored_requests
from filmloom.schemas import NAME_FIELD
from filmloom.scratch import materialize

PAGE_SIZE = 10


def compute_term_scores(terms: DataFrame, index: TermIndex) -> DataFrame:
    """Compute each query term's BM25 contribution to every unit that contains it."""
    matches = index.postings.join(
        materialize(terms.join(index.term_stats(), TERM_KEY)), TERM_KEY
    )
    return matches.withColumn(
        "contribution", expr("weight * idf") * bm25.tf_saturation()
    )


def extract_keyword_values(collections: Collections) -> DataFrame:
    """Return ``(index_name, id, field, value)`` for each document's id and unanalysed name."""
    return union_all(
        documents.selectExpr(
            f"'{index_name}' AS index_name",
            "id",
            "stack(2, 'id', id, '{0}.raw', {0}) AS (field, value)".format(
                NAME_FIELD[index_name]
            ),
        )
        for index_name, documents in collections.items()
    ).filter("value IS NOT NULL")


def find_exact_matches(requests: DataFrame, collections: Collections) -> DataFrame:
    """Return ``(request_id, index_name, id)`` for every document matching a ``term`` request."""
    queries = requests.filter("kind = 'term'").selectExpr(
        "request_id", *FIELD_KEY, "query_text AS value"
    )
    matches = extract_keyword_values(collections).join(queries, [*FIELD_KEY, "value"])
    return matches.select("request_id", "index_name", "id")


def compute_keyword_scores(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Score ``query_string`` requests whose entire text equals a movie's id or title."""
    keywords = extract_keyword_values({"movies": movies})
    queries = requests.filter("kind = 'query_string'").selectExpr(
        "request_id", "kind", "1 AS clauses", "0 AS clause_no", "query_text AS value"
    )
    matches = keywords.join(queries, "value")
    field_counts = keywords.groupBy("field").agg(expr("count(*) AS units"))
    # Safe to broadcast: there are only two keyword fields.
    doc_freqs = (
        matches.groupBy("request_id", "field")
        .count()
        .join(broadcast(field_counts), "field")
    )
    scores = doc_freqs.select(
        "request_id", "field", bm25.idf("count").alias("contribution")
    )
    return matches.join(scores, ["request_id", "field"])


def compute_document_scores(contributions: DataFrame) -> DataFrame:
    """Aggregate contributions into one ``score`` per request and hit.

    All clauses must match in the same scope (``place``): the document for ``must``, otherwise the
    unit. Scopes are scored first and then combined map-side, so a document may have any number of
    entries.
    """
    hit_key = ["request_id", "kind", "id"]
    scope_expr = "if(kind = 'must', '', concat_ws('/', field, element_id)) AS place"
    return (
        contributions.selectExpr(
            *hit_key, "clauses", "clause_no", scope_expr, "contribution"
        )
        .repartition("request_id", "id", "place")
        .groupBy(*hit_key, "clauses", "place")
        .agg(
            expr("sum(contribution) AS score"),
            expr("count(DISTINCT clause_no) AS matched"),
        )
        .filter("matched = clauses")
        .groupBy(hit_key)
        .agg(expr("if(kind = 'nested', avg(score), max(score)) AS score"))
        .drop("kind")
    )


def all_hits(
    requests: DataFrame,
    analyzer: Analyzer,
    get_index: Callable[..., TermIndex],
    movies: DataFrame,
) -> DataFrame:
    """Return ``(request_id, id, score)`` for every hit of a mixed batch, in one postings scan.

    ``get_index`` returns the full index or, when given terms, the subset that contains them.
    """
    terms = expand_fuzzy_terms(
        analyse_requests(requests, analyzer).terms, get_index().terms
    )
    contributions = [
        compute_term_scores(terms, get_index(terms)),
        compute_keyword_scores(requests, movies),
    ]
    return compute_document_scores(union_all(contributions))


def rank_hits(hits: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the top ``size`` hits per request with their ``hit_rank``, breaking ties by id."""
    return top_per_group(
        hits, ["request_id"], [bm25.score_desc("score"), "id"], size, "hit_rank"
    )


def get_top_hits(hits: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the result of `rank_hits` with each request's exact ``total_hits``."""
    # Counting scores, not rows, keeps the two branches alike, so Spark reuses their shuffle.
    totals = hits.groupBy("request_id").agg(expr("count(score) AS total_hits"))
    top_hits = rank_hits(hits, size).join(totals, "request_id")
    return top_hits.select("request_id", "hit_rank", "id", "score", "total_hits")


def build_result_pages(
    requests: DataFrame, top_hits: DataFrame, collections: Collections
) -> DataFrame:
    """Add display names and ratings to the top hits. A request without hits gets one rank-0 row."""
    scored_requests = get_scored_requests(requests).drop("must")
    request_hits = scored_requests.join(top_hits, "request_id", "left")
    pages = materialize(request_hits.fillna(0, ["hit_rank", "total_hits"]))
    display_values = union_all(
        documents.filter("coalesce(_segment, 0) = 0").selectExpr(
            f"'{index_name}' AS index_name",
            "id",
            f"{NAME_FIELD[index_name]} AS display_name",
            *(["imdb_rating"] if index_name == "movies" else []),
        )
        for index_name, documents in collections.items()
    )
    results = union_all(
        [display_values.join(pages, ["index_name", "id"]), pages.filter("id IS NULL")]
    )
    return results.select(
        "request_id", "kind", *top_hits.columns[1:], "display_name", "imdb_rating"
    )


def find_more_like_this(
    examples: DataFrame, index: TermIndex, max_terms: int
) -> DataFrame:
    """For each ``(request_id, id)``, score the other documents containing its top TF-IDF terms."""
    example_terms = index.postings.join(examples, "id").join(
        index.term_stats(), TERM_KEY
    )
    weighted_terms = example_terms.withColumn("salience", expr("tf * idf"))
    order = [bm25.score_desc("salience"), "term"]
    top_terms = top_per_group(weighted_terms, ["request_id"], order, max_terms, "rank")
    terms = materialize(
        top_terms.selectExpr("request_id", "id AS example", *TERM_KEY, "idf", "avgdl")
    )
    return (
        index.postings.join(terms, TERM_KEY)
        .filter("id != example")
        .groupBy("request_id", "id")
        .agg(F.sum(col("idf") * bm25.tf_saturation()).alias("score"))
    )
