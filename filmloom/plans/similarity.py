"""Jobs that find similar films and terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat_ws, explode

from filmloom.catalogue import filter_with_modified_time
from filmloom.functions.analysis import tokens
from filmloom.operators.credits import exclude_placeholder_people
from filmloom.operators.graph import CreditGraph
from filmloom.operators.indexing import TERM_KEY, TermIndex
from filmloom.operators.neighbours import find_exact_neighbours, find_nearest_neighbours
from filmloom.operators.set_similarity import find_similar_groups, find_similar_rows
from filmloom.operators.vocabulary import build_context_vectors
from filmloom.plans import job
from filmloom.scratch import materialize
from filmloom.sources.tables import read_analyzer, read_catalogue, read_table


@job
def films_sharing_cast(
    spark: SparkSession, data_dir: str, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find all film pairs with similar cast and crew, such as sequels and duplicate records."""
    catalogue = read_catalogue(spark, data_dir)
    graph = CreditGraph.of(
        catalogue.film_work,
        exclude_placeholder_people(catalogue),
        catalogue.person_film_work,
    )
    pairs = find_similar_groups(graph.edges.toDF("id", "item"), threshold, min_shared)
    for side in "ab":
        id_lookup = graph.nodes.selectExpr(f"node AS id_{side}", f"id AS {side}")
        pairs = pairs.join(id_lookup, f"id_{side}")
    film_id_cols = ["least(a, b) AS film_a", "greatest(a, b) AS film_b"]
    return pairs.selectExpr(*film_id_cols, "shared", "jaccard")


@job
def near_duplicate_films(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_tokens: int = 10
) -> DataFrame:
    """Find all near-duplicate film pairs by Jaccard similarity of 3-word description shingles."""
    shingle_hash = "xxhash64(words[end - 2], words[end - 1], words[end])"
    shingled = (
        read_table(spark, data_dir, "film_work")
        # Use a generator so that Spark does not re-tokenise for every reference to `words`.
        .select("id", explode(array(tokens("description"))).alias("words"))
        .filter(f"array_size(words) >= {max(min_tokens, 3)}")
        .selectExpr(
            "id",
            f"transform(sequence(2, size(words) - 1), end -> {shingle_hash}) AS items",
        )
    )
    return find_similar_rows(shingled, threshold).toDF("film_a", "film_b", "jaccard")


@job
def similar_movies(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of TF-IDF description vectors."""
    catalogue = read_catalogue(spark, data_dir)
    analyzer = read_analyzer(spark, data_dir)
    index = TermIndex.of_descriptions(catalogue, analyzer)
    weights = index.postings.join(materialize(index.term_stats()), TERM_KEY).selectExpr(
        "id", "term AS feature", "tf * idf AS weight", "df AS holders"
    )
    return find_nearest_neighbours(weights, size).toDF(
        "id", "similar_id", "similar_rank", "similarity"
    )


@job
def related_terms(
    spark: SparkSession, data_dir: str, size: int = 10, reach: int = 5
) -> DataFrame:
    """Find each term's nearest neighbours for query expansion beyond spelling variants.

    Terms are related if they appear in similar contexts, even if they never co-occur.
    ``similarity`` is the cosine similarity of their full context vectors, and the search is exact.
    """
    movies = filter_with_modified_time(read_table(spark, data_dir, "film_work"))
    terms = read_analyzer(spark, data_dir).terms(concat_ws(" ", "title", "description"))
    vectors = build_context_vectors(movies.select(terms.alias("terms")), reach)
    neighbours = find_exact_neighbours(vectors, size)
    return neighbours.toDF("term", "related_term", "related_rank", "similarity")
