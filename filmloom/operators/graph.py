"""Compute distances and centrality in the film-person graph using iterative joins.

Node IDs are numeric to keep shuffles small. Each iteration is materialized to shared storage,
which truncates the query plan and limits recomputation after executor loss to one iteration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from filmloom.frames import union_all
from filmloom.operators.components import assign_node_ids
from filmloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Union and materialize the completed BFS levels once this many have accumulated.
_MAX_OPEN_LEVELS = 32


def _chebyshev_weights(radius: float) -> Iterator[float]:
    """Yield the Chebyshev extrapolation weight of each iteration for the given spectral radius."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - radius**2 * weight / 4)
        yield weight


@dataclass(frozen=True)
class CreditGraph:
    """Films and people as ``nodes (node_type, id, node)``, credits as ``edges (film, person)``."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, films: DataFrame, people: DataFrame, links: DataFrame) -> "CreditGraph":
        """Build the graph from distinct links between the given films and people, ignoring role."""
        films = films.selectExpr("'film' AS node_type", "id")
        nodes = assign_node_ids(
            films.union(people.selectExpr("'person' AS node_type", "id"))
        )
        for node_type, key in (("person", "person_id"), ("film", "film_work_id")):
            endpoints = (
                nodes.filter(f"node_type = '{node_type}'")
                .select("id", "node")
                .toDF(key, node_type)
            )
            links = links.join(endpoints, key)
        return cls(nodes, materialize(links.select("film", "person").distinct()))

    def people(self) -> DataFrame:
        """Return ``(id, person)`` for every person, including those without credits."""
        return self.nodes.filter("node_type = 'person'").selectExpr(
            "id", "node AS person"
        )

    def distances(self, sources: DataFrame) -> DataFrame:
        """Return ``(person, distance)`` for each person reachable from a source via shared films.

        The breadth-first search steps from people to films to people, so a large cast is never
        expanded into pairs. Edges of visited people are pruned once the frontier stops growing,
        and again each time it halves. This keeps a long tail of small levels cheap.
        """
        edges, (frontier, frontier_size) = self.edges, materialize_with_count(
            sources.select("person")
        )
        prev_frontier = frontier
        levels = []
        size_at_last_prune = float("inf")
        for distance in count():
            levels.append(frontier.withColumn("distance", lit(distance)))
            if len(levels) == _MAX_OPEN_LEVELS:
                levels = [materialize(union_all(levels))]
            films = (
                edges.join(frontier, "person", "left_semi").select("film").distinct()
            )
            neighbours = (
                edges.join(materialize(films), "film", "left_semi")
                .select("person")
                .distinct()
            )
            # A visited neighbour can only be in the current or previous frontier.
            unvisited = neighbours.join(
                frontier.union(prev_frontier), "person", "left_anti"
            )
            prev_frontier = frontier
            prev_frontier_size = frontier_size
            frontier, frontier_size = materialize_with_count(unvisited)
            if not frontier_size:
                break
            if frontier_size <= min(prev_frontier_size, size_at_last_prune / 2):
                remaining_edges = edges.join(union_all(levels), "person", "left_anti")
                edges = materialize(remaining_edges)
                size_at_last_prune = frontier_size
        return union_all(levels)

    def pagerank(self, damping: float = 0.85, tolerance: float = 0.009) -> DataFrame:
        """Return PageRank as ``(node, credits, score)`` for non-isolated nodes. Scores average 1.

        Each iteration propagates scores from films to people and back. Chebyshev extrapolation
        (Golub and Varga, 1961) converges in far fewer steps than plain iteration. A film's
        ``floor`` is its score if every person had only the base score. The loop stops when all
        residuals are within ``tolerance`` times their floor, which bounds the relative error of
        every score by ``tolerance``.
        """
        base_score = 1 - damping
        damping_squared = damping**2
        score_expr = f"{base_score}D + {damping}D * sum(share)"

        def aggregate_scores(contributions: DataFrame) -> DataFrame:
            agg_exprs = [expr("count(*) AS credits"), expr(f"{score_expr} AS score")]
            return contributions.groupBy("node").agg(*agg_exprs)

        people = materialize(
            aggregate_scores(self.edges.selectExpr("person AS node", "0D AS share"))
        )
        films = materialize(
            aggregate_scores(self._shares(people, "person", "film"))
        ).selectExpr(
            "node",
            "credits",
            "score AS floor",
            f"score / {1 - damping_squared} AS score",
            "0D AS older",
        )
        for weight in _chebyshev_weights(damping_squared / (2 - damping_squared)):
            people = materialize(
                aggregate_scores(self._shares(films, "film", "person"))
            )
            passthrough_cols = [
                expr(f"max({name}) AS {name}") for name in films.columns[1:]
            ]
            step_expr = f"score + {2 / (2 - damping_squared)}D * residual"
            updated_films, error = materialize_with_metric(
                union_all([self._shares(people, "person", "film"), films])
                .groupBy("node")
                .agg(*passthrough_cols, expr(f"{score_expr} - max(score) AS residual"))
                .selectExpr(
                    "node",
                    "credits",
                    "floor",
                    f"{weight}D * ({step_expr}) + {1 - weight}D * older AS score",
                    "score AS older",
                    "residual",
                ),
                "coalesce(max(abs(residual) / floor), 0)",
            )
            if error <= tolerance:
                return films.select(people.columns).union(people)
            films = updated_films.drop("residual")

    def _shares(self, scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        """Return each edge's score contribution from its source node to its destination node."""
        contributions = scores.selectExpr(
            f"node AS {src_col}", "score / credits AS share"
        )
        return self.edges.join(contributions, src_col).selectExpr(
            f"{dst_col} AS node", "share"
        )
