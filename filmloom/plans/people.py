"""Jobs that analyse person names, collaborations and the credit graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc_nulls_last, expr

from filmloom.operators.components import connected_components
from filmloom.operators.credits import (
    exclude_placeholder_people,
    find_repeated_collaborations,
)
from filmloom.operators.graph import CreditGraph
from filmloom.operators.names import (
    normalise_person_names,
    find_duplicate_groups,
    find_spelling_variants,
)
from filmloom.plans import job
from filmloom.scratch import materialize
from filmloom.sources.tables import read_catalogue, read_table


def _build_credit_graph(spark: SparkSession, data_dir: str) -> CreditGraph:
    catalogue = read_catalogue(spark, data_dir)
    return CreditGraph.of(
        catalogue.film_work,
        exclude_placeholder_people(catalogue),
        catalogue.person_film_work,
    )


@job
def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director-actor pairs who share at least two films, with those films' rating stats."""
    return find_repeated_collaborations(read_catalogue(spark, data_dir))


@job
def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person names at edit distance 1, with the number of people using each spelling."""
    return find_spelling_variants(
        normalise_person_names(read_table(spark, data_dir, "person"))
    )


@job
def duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate person records and choose a canonical id for each group."""
    return find_duplicate_groups(read_catalogue(spark, data_dir))


@job
def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each person's connected component in the credit graph."""
    graph = _build_credit_graph(spark, data_dir)
    nodes = graph.nodes.join(
        connected_components(graph.edges.toDF("a", "b")), "node", "left"
    )
    nodes = nodes.withColumn("component", coalesce("component", "node"))
    component_stats = nodes.groupBy("component").agg(
        expr("min(id) FILTER (WHERE node_type = 'person') AS component_id"),
        expr("count_if(node_type = 'person') AS people"),
        expr("count_if(node_type = 'film') AS films"),
    )
    people = nodes.filter("node_type = 'person'").join(
        materialize(component_stats), "component"
    )
    return people.select("id", "component_id", "people", "films")


@job
def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees of separation from the most credited person; null for unreachable people."""
    graph = _build_credit_graph(spark, data_dir)
    credit_counts = graph.people().join(
        graph.edges.groupBy("person").count(), "person", "left"
    )
    origin = materialize(credit_counts.orderBy(desc_nulls_last("count"), "id").limit(1))
    return (
        graph.people()
        .join(graph.distances(origin), "person", "left")
        .select("id", origin.select("id").scalar().alias("origin_id"), "distance")
    )


@job
def credit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for films and people in the credit graph as a search popularity signal."""
    graph = _build_credit_graph(spark, data_dir)
    return graph.nodes.join(graph.pagerank(), "node").drop("node")
