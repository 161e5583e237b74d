"""Jobs that execute the saved search requests.

If ``target`` is set, a job queries the index stored there, building it first if it is missing.
Otherwise, jobs that handle a single request kind build an index on the fly, covering only the
fields and terms their requests reference.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, concat_ws, expr

from filmloom.frames import create_literal_frame, union_all
from filmloom.functions.analysis import Analyzer
from filmloom.functions.values import valid_rating_or_null
from filmloom.keys import filter_by_keys
from filmloom.operators import fuzzy, search
from filmloom.operators.completions import completions, get_weighted_names
from filmloom.operators.documents import (
    build_film_lists,
    summarise_collections,
    rebuild,
)
from filmloom.operators.entries import documents_and_entries
from filmloom.operators.facets import FACET_SIZE
from filmloom.operators.indexing import (
    TERM_KEY,
    TermIndex,
    build_catalogue_postings,
    build_catalogue_vocabulary,
    postings,
)
from filmloom.operators.requests import TOP_LEVEL_FIELDS, analyse_requests
from filmloom.operators.units import Fields, extract_catalogue_strings
from filmloom.plans import job
from filmloom.schemas import COLLECTIONS, PLACEHOLDER
from filmloom.scratch import materialize, scratch_folder, write_table
from filmloom.sinks.search_store import SearchStore
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table

# Queries run by the acceptance checks, as (check, kind, field, query_text).
_CHECKED_SEARCHES = [
    ("na_hits", "query_string", None, "N//A"),
    ("fuzzy_camp", "fuzzy", None, "camp"),
    ("nested_actor", "nested", "actors.name", "Camp"),
]


def _requests(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    requests = read_table(spark, data_dir, "search_requests")
    return requests.filter(f"kind = '{kind}'") if kind else requests


def _load_query_terms(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> tuple[Analyzer, DataFrame, Fields]:
    """Return the analyzer, query terms and searched fields, optionally for one request kind."""
    analyzer = read_analyzer(spark, data_dir)
    terms, fields = analyse_requests(_requests(spark, data_dir, kind), analyzer)
    # With no query terms nothing can match, so fall back to an arbitrary field.
    return analyzer, terms, fields or {"movies": ["title"]}


def _compute_term_scores(
    spark: SparkSession, data_dir: str, kind: str, target: str | None
) -> DataFrame:
    catalogue = read_catalogue(spark, data_dir)
    analyzer, terms, fields = _load_query_terms(spark, data_dir, kind)
    store = SearchStore(spark, target, analyzer).built(catalogue) if target else None
    if kind == "fuzzy":
        vocabulary = (
            store.index().terms
            if store
            else build_catalogue_vocabulary(catalogue, analyzer, fields)
        )
        terms = fuzzy.expand_fuzzy_terms(terms, vocabulary)
    if store:
        return search.compute_term_scores(terms, store.index(terms))
    catalogue_postings = build_catalogue_postings(catalogue, analyzer, fields)
    return search.compute_term_scores(
        terms, TermIndex.of_terms(catalogue_postings, terms)
    )


def _get_top_hits(
    spark: SparkSession, data_dir: str, kind: str, target: str | None
) -> DataFrame:
    return search.get_top_hits(
        search.compute_document_scores(
            _compute_term_scores(spark, data_dir, kind, target)
        )
    )


def _build_search_store(
    spark: SparkSession, data_dir: str, target: str | None, collections: Collection[str]
) -> SearchStore:
    target = target or scratch_folder(spark, "search")
    store = SearchStore(spark, target, read_analyzer(spark, data_dir))
    return store.built(read_catalogue(spark, data_dir), collections)


@job
def search_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and nested entries in each collection."""
    index_names = create_literal_frame(
        spark, ["index_name"], [(name,) for name in COLLECTIONS]
    )
    df = union_all(
        [documents_and_entries(read_catalogue(spark, data_dir)), index_names]
    )
    return df.groupBy("index_name").agg(
        expr("count_if(NOT is_entry) AS documents"),
        expr("count_if(is_entry) AS nested_entries"),
    )


@job
def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up documents by exact id, title or name. Only matching documents are built."""
    catalogue = read_catalogue(spark, data_dir)
    sources = {name: catalogue.document_rows(name) for name in COLLECTIONS}
    matches = materialize(
        search.find_exact_matches(_requests(spark, data_dir), sources)
    )
    documents = summarise_collections(
        {name: rebuild(catalogue, name, matches) for name in COLLECTIONS}
    )
    return matches.join(documents, ["index_name", "id"]).selectExpr(
        "request_id", *documents.columns
    )


@job
def search_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 hits per single-field full-text request, ranked by BM25."""
    return _get_top_hits(spark, data_dir, "match", target)


@job
def search_multi_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 movies per request, scoring each by the best of its five fields."""
    return _get_top_hits(spark, data_dir, "multi_match", target)


@job
def search_fuzzy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 movies per request, using fuzzy matching across five fields."""
    return _get_top_hits(spark, data_dir, "fuzzy", target)


@job
def search_bool_must(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 hits matching all clauses of each request, summing the clause scores."""
    return _get_top_hits(spark, data_dir, "must", target)


@job
def search_nested(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 documents per request where a single nested entry matches all clauses."""
    return _get_top_hits(spark, data_dir, "nested", target)


@job
def search_all_fields(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the top 10 movies per free-text request over all top-level text and keyword fields."""
    text_scores = _compute_term_scores(spark, data_dir, "query_string", target)
    if target:
        movies = _build_search_store(
            spark, data_dir, target, COLLECTIONS
        ).collections()["movies"]
    else:
        movies = read_catalogue(spark, data_dir).document_rows("movies")
    keyword_scores = search.compute_keyword_scores(_requests(spark, data_dir), movies)
    return search.get_top_hits(
        search.compute_document_scores(union_all([text_scores, keyword_scores]))
    )


@job
def search_relevance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Explain `search_match` by breaking down each top hit's score by query term."""
    term_scores = _compute_term_scores(spark, data_dir, "match", target)
    ranked_hits = materialize(
        search.rank_hits(search.compute_document_scores(term_scores))
    )
    bm25_cols = [
        "bigint(weight) AS query_tf",
        "tf",
        "dl",
        "df",
        "avgdl",
        "idf",
        "contribution",
    ]
    hit_term_scores = term_scores.join(ranked_hits, ["request_id", "id"], "left_semi")
    return hit_term_scores.selectExpr("request_id", "id", "term", *bm25_cols)


@job
def fuzzy_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed terms that each fuzzy query term expands to, with their weights."""
    analyzer, terms, fields = _load_query_terms(spark, data_dir, "fuzzy")
    vocabulary = build_catalogue_vocabulary(
        read_catalogue(spark, data_dir), analyzer, fields
    )
    return fuzzy.get_fuzzy_expansions(terms, vocabulary).selectExpr(
        "request_id", "query_term", "field", "term", "edits", "closeness AS weight"
    )


@job
def search_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely spelling correction from the index for each unmatched query term."""
    analyzer, terms, fields = _load_query_terms(spark, data_dir)
    catalogue_postings = build_catalogue_postings(
        read_catalogue(spark, data_dir), analyzer, fields
    )
    return fuzzy.suggest_corrections(terms, TermIndex.of(catalogue_postings).terms)


@job
def search_completions(
    spark: SparkSession, data_dir: str, target: str | None = None, size: int = 5
) -> DataFrame:
    """Write the autocomplete table containing the top titles or names for each prefix."""
    table = completions(get_weighted_names(read_catalogue(spark, data_dir)), size)
    return write_table(table, target or scratch_folder(spark, "completions"))


@job
def search_with_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total hit count and mean rating by genre name for each multi-match request."""
    catalogue = read_catalogue(spark, data_dir)
    analyzer, terms, fields = _load_query_terms(spark, data_dir, "multi_match")
    # Scores are not needed, so prune the credits of people whose names match no query term.
    name_matches = postings(catalogue.person, analyzer, "full_name").join(
        terms, "term", "left_semi"
    )
    matched_person_ids = materialize(name_matches.select("id"))
    strings = extract_catalogue_strings(
        catalogue.narrowed("person", matched_person_ids), fields
    )
    matches = postings(strings, analyzer).join(terms, TERM_KEY)
    movies = build_film_lists(catalogue, ["genre"]).join(catalogue.film_work, "id")
    return (
        matches.select("request_id", "id")
        .distinct()
        .join(
            movies.selectExpr("id", "rating", "array_distinct(genre.name) AS names"),
            "id",
        )
        .selectExpr("request_id", "rating", "explode(names) AS genre_name")
        .filter("genre_name IS NOT NULL")
        .groupBy("request_id", "genre_name")
        .agg(
            expr("count(*) AS doc_count"),
            avg(valid_rating_or_null("rating")).alias("avg_rating"),
        )
    )


@job
def more_like_this(
    spark: SparkSession, data_dir: str, term_count: int = 25
) -> DataFrame:
    """Return the top 10 similar movies per id lookup, matched on distinctive description terms."""
    catalogue = read_catalogue(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    index = TermIndex.of_descriptions(catalogue, analyzer)
    lookups = _requests(spark, data_dir, "term").filter(
        "index_name = 'movies' AND field = 'id'"
    )
    seed_movies = lookups.selectExpr("request_id", "query_text AS id")
    return search.get_top_hits(
        search.find_more_like_this(seed_movies, index, term_count)
    )


@job
def top_hits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run all requests against the stored index; return the hit count and top 10 hits for each."""
    store = _build_search_store(spark, data_dir, target, COLLECTIONS)
    requests = _requests(spark, data_dir)
    collections = store.collections()
    hits = search.all_hits(requests, store.analyzer, store.index, collections["movies"])
    return search.build_result_pages(requests, search.get_top_hits(hits), collections)


def _count_by_condition(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count rows matching each named condition in one scan, as ``(check_name, observed)``."""
    count_exprs = [
        f"count_if({condition}) AS {check}" for check, condition in conditions.items()
    ]
    return df.selectExpr(*count_exprs).unpivot(
        [], list(conditions), "check_name", "observed"
    )


@job
def acceptance_checks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and index the movies, then return the observed counts for eight end-to-end checks."""
    store = _build_search_store(spark, data_dir, target, ["movies"])
    movies = store.collections()["movies"]
    requests = create_literal_frame(
        spark, ["request_id", "kind", "field", "query_text"], _CHECKED_SEARCHES
    ).selectExpr(
        "*", "'movies' AS index_name", "array(struct(field, query_text)) AS must"
    )
    hits = materialize(search.all_hits(requests, store.analyzer, store.index, movies))
    has_placeholder = concat_ws("\n", *TOP_LEVEL_FIELDS, "genre.name").contains(
        PLACEHOLDER
    )
    na_hits = filter_by_keys(movies, "id", hits.filter("request_id = 'na_hits'"))
    genre_names = movies.selectExpr("explode(genre.name)").dropna().distinct()
    movie_conditions = {
        "all_movies": "true",
        "one_writer": "size(writers_names) = 1",
        "no_director": "size(director) = 0",
    }
    return union_all(
        [
            _count_by_condition(
                hits,
                {check: f"request_id = '{check}'" for check, *_ in _CHECKED_SEARCHES},
            ),
            _count_by_condition(movies, movie_conditions),
            _count_by_condition(
                na_hits.filter(has_placeholder), {"na_literals": "true"}
            ),
            _count_by_condition(
                genre_names.limit(FACET_SIZE), {"genre_buckets": "true"}
            ),
        ]
    )
