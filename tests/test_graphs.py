"""Tests for connected components and PageRank against Python reference implementations on edge-case topologies."""

import random
from collections import defaultdict

import pytest

from tallymill.jobs import purchase_graph
from tallymill.operators import graphs
from tallymill.session import settings
from tallymill.sources.records import table_from_list
from tests.support import LARGE_INPUT_CONF, assert_matches_sql, assert_rows

CHAIN_EDGES = [(i, i + offset) for i in range(300) for offset in (0, 1)]
HUB_EDGES = [(1000, 1000 + i) for i in range(150)] + [
    (2000 + i, 2000) for i in range(150)
]
PAIR_EDGES = [(-i, -i - 1) for i in range(1, 30)]


def generate_sparse_edges():
    randrange = random.Random(1).randrange
    return list({(randrange(3000, 3200), randrange(3000, 3200)) for _ in range(220)})


def build_adjacency_list(edges):
    adjacency = defaultdict(list)
    for left, right in edges:
        adjacency[True, left].append((False, right))
        adjacency[False, right].append((True, left))
    return adjacency


def reference_components(edges):
    adjacency = build_adjacency_list(edges)
    rows_by_vertex = {}
    for start in adjacency:
        if start not in rows_by_vertex:
            component = [start]
            for vertex in component:
                component += [
                    neighbour
                    for neighbour in adjacency[vertex]
                    if neighbour not in component
                ]
            component_id = min(vertex_id for is_left, vertex_id in component if is_left)
            rows_by_vertex |= {
                vertex: (*vertex, component_id, len(component)) for vertex in component
            }
    return rows_by_vertex.values()


def make_edges_df(spark, edges):
    return table_from_list(spark, edges, "left bigint, right bigint")


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    step_calls = []
    original_step = graphs._first_neighbours
    monkeypatch.setattr(
        graphs,
        "_first_neighbours",
        lambda *args: step_calls.append(args) or original_step(*args),
    )
    edges = CHAIN_EDGES + HUB_EDGES + PAIR_EDGES + generate_sparse_edges()
    assert_rows(
        graphs.connected_components(make_edges_df(spark, edges)),
        reference_components(edges),
    )
    assert len(step_calls) < 25


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_with_salted_hub_vertices(spark, iterations):
    edges = HUB_EDGES + PAIR_EDGES + generate_sparse_edges()
    adjacency = build_adjacency_list(edges)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            vertex: score / len(adjacency[vertex]) for vertex, score in scores.items()
        }
        scores = {
            vertex: 0.3
            + 0.7 * sum(contributions[neighbour] for neighbour in neighbours)
            for vertex, neighbours in adjacency.items()
        }

    with settings(spark, LARGE_INPUT_CONF):
        ranks_df = graphs.page_rank(
            make_edges_df(spark, edges), iterations, damping=0.7
        )
    assert_rows(ranks_df, [(*vertex, score) for vertex, score in scores.items()])


def test_graph_build_overwrites_previous_output(spark, shop_dir, awkward_dir, tmp_path):
    for data_dir in (shop_dir, awkward_dir):
        purchase_graph.purchase_graph_build(spark, data_dir, str(tmp_path))
    edges_query = """
        SELECT customer_id, product_id, count(*) AS n_orders FROM shop_orders
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "edges")), awkward_dir, edges_query
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "vertices")),
        awkward_dir,
        purchase_graph.VERTEX_DEGREES_SQL,
    )
