"""Tests for connected components, shortest paths and PageRank against brute-force results."""

import random
from collections import Counter, defaultdict

import pytest

from filmloom.operators import components
from filmloom.operators.components import connected_components
from filmloom.operators.graph import CreditGraph
from filmloom.plans import people
from tests.support import by_id, frame, settings, run_reference_sql, table, values


def _build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def _distances_from(source, adjacency) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def around(odd_dir):
    credits = run_reference_sql(odd_dir, "real_credits")
    return _build_adjacency(
        (("film", row["film"]), ("person", row["person"])) for row in credits
    )


@pytest.fixture(scope="module")
def real_ids(odd_dir):
    return sorted(
        row["id"] for row in table(odd_dir, "person") if row["full_name"] != "N/A"
    )


def test_credit_components(spark, odd_dir, around, real_ids):
    expected = {}
    for person_id in real_ids:
        if person_id not in expected:
            component = _distances_from(("person", person_id), around.copy())
            node_counts = Counter(kind for kind, _ in component)
            summary = (person_id, node_counts["person"], node_counts["film"])
            expected |= {
                node_id: summary for kind, node_id in component if kind == "person"
            }
    actual = values(people.credit_components(spark, odd_dir))
    assert actual == [(person_id, *expected[person_id]) for person_id in real_ids]


def test_components_of_chains_and_hubs_that_span_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 1)
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1_500)] + [(-1, 10**15 + n) for n in range(500)]
    edges += [
        (rng.randrange(2_000, 3_000), rng.randrange(2_000, 3_000)) for _ in range(500)
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(
            values(connected_components(frame(spark, "a bigint, b bigint", edges)))
        )
    adjacency = _build_adjacency(edges)
    members = defaultdict(set)
    for node, component in actual.items():
        members[component].add(node)
    assert actual.keys() == adjacency.keys()
    assert all(
        nodes == _distances_from(node, adjacency).keys()
        for node, nodes in members.items()
    )


def test_collaboration_distance(spark, odd_dir, around, real_ids):
    source_id = min(
        real_ids, key=lambda key: (-len(around.get(("person", key), ())), key)
    )
    hops_by_node = _distances_from(("person", source_id), around)
    distances = {
        key: hops // 2 for (kind, key), hops in hops_by_node.items() if kind == "person"
    }
    actual = values(people.collaboration_distance(spark, odd_dir))
    assert actual == [(key, source_id, distances.get(key)) for key in real_ids]


def test_distances_along_a_long_chain(spark):
    length = 35
    credits = [(-1 - n, n + step) for n in range(length) for step in (0, 1)] + [
        (-9_999, 9_999)
    ]
    graph = CreditGraph(None, frame(spark, "film bigint, person bigint", credits))
    distances_df = graph.distances(frame(spark, "person bigint", [(0,)]))
    assert values(distances_df) == [(n, n) for n in range(length + 1)]


def test_credit_rank_is_within_one_percent(spark, odd_dir, around):
    exact = dict.fromkeys(around, 1.0)
    for _ in range(150):
        exact = {
            v: 0.15 + 0.85 * sum(exact[u] / len(around[u]) for u in around[v])
            for v in around
        }
    ranked_df = people.credit_rank(spark, odd_dir).selectExpr(
        "*", "node_type || id AS key"
    )
    actual = by_id(ranked_df, "key")
    assert len(actual) == len(exact)
    for node, score in exact.items():
        assert actual["".join(node)]["credits"] == len(around[node])
        assert actual["".join(node)]["score"] == pytest.approx(score, rel=0.01)
