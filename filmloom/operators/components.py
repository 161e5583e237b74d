"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from filmloom.schemas import LONG, record
from filmloom.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Number of Arrow batches of edges that a task processes at once, which bounds its memory use.
_BATCHES_PER_CHUNK = 200

# Larger partitions allow more local contraction, so the edges are coalesced as the graph shrinks.
EDGES_PER_TASK = 250_000

_STARS_SCHEMA = record(node=LONG, centre=LONG, rank=LONG)


def assign_node_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``node`` id to each row, materialized so that task retries cannot change it."""
    return materialize(rows.withColumn("node", monotonically_increasing_id()))


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components connected by edges ``(a, b)`` using vectorised union-find.

    ``roots`` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_to_stars(
    frames: Iterator[pd.DataFrame], seed: int
) -> Iterator[pd.DataFrame]:
    """Map each node to the node of lowest random rank in its component, per chunk of edges."""
    for chunk in batched(frames, _BATCHES_PER_CHUNK):
        endpoints, nodes = pd.factorize(pd.concat(chunk).to_numpy().ravel())
        ranks = pd.util.hash_array(nodes + (seed << 48)).view(np.int64)
        rank_order = ranks.argsort()
        a, b = rank_order.argsort()[endpoints].reshape(-1, 2).T
        roots = union_components(np.arange(len(nodes)), a, b)
        nodes = nodes[rank_order]
        ranks = ranks[rank_order]
        yield pd.DataFrame(
            {"node": nodes, "centre": nodes[roots], "rank": ranks[roots]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``.

    Each component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the node of
    lowest random rank among itself and its neighbours as its representative, and edges are remapped
    to the representatives. The graph shrinks by a constant factor per iteration, so even a long
    chain needs only O(log n) iterations. As a map-side combiner, each task first contracts its own
    edges into stars, which usually leaves two or three iterations. Every iteration is
    materialized, so losing an executor costs at most one iteration.
    """
    mappings = []
    for seed in count():
        stars, num_edges = materialize_with_count(
            edges.mapInPandas(partial(_contract_to_stars, seed=seed), _STARS_SCHEMA)
        )
        assignments = stars.groupBy("node").agg(
            expr("min_by(centre, rank) AS component"),
            expr("min(centre) != max(centre) AS bridges"),
        )
        assignments, has_unmerged = materialize_with_metric(
            assignments, "bool_or(bridges)"
        )
        mappings.append(representatives := assignments.drop("bridges"))
        if not has_unmerged:
            break
        edges = (
            stars.join(representatives.toDF("node", "a"), "node")
            .join(representatives.toDF("centre", "b"), "centre")
            .where("a != b")
            .select("a", "b")
            .distinct()
            .coalesce(num_edges // EDGES_PER_TASK + 1)
        )

    components = mappings.pop()
    for representatives in reversed(mappings):
        resolved = representatives.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components
