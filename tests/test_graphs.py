"""Test connected components, PageRank and rating biases against local reference solutions."""

import random

import numpy as np
import pytest

from starsift.operators import graphs
from starsift.plans import recommending, users, users_sql
from tests import odd_tables
from tests.support import assert_same_rows, rows_of, run_sql, measure_shuffle_writes

USER_IDS = sorted({profile[0] for profile in odd_tables.USER_PROFILES} - {None})


@pytest.fixture(scope="module")
def adjacency(odd_dir):
    matrix = np.zeros((len(USER_IDS), len(USER_IDS)))
    for user, friend in rows_of(run_sql(users_sql.FRIEND_LINKS, odd_dir)):
        matrix[USER_IDS.index(user), USER_IDS.index(friend)] = 1
    return matrix


def test_friend_circles_match_connected_components(spark, odd_dir, adjacency, at_scale):
    reachability = (
        np.linalg.matrix_power(adjacency + np.eye(len(adjacency)), len(adjacency)) > 0
    )
    expected = [
        (user, neighbors.sum(), USER_IDS[component.argmax()], component.sum())
        for user, neighbors, component in zip(
            USER_IDS, adjacency, reachability, strict=True
        )
    ]
    assert_same_rows(users.friend_circles(spark, odd_dir), expected)


def test_each_long_chain_forms_one_connected_component(frame):
    nodes = random.Random(5).sample(range(3000), 3000)
    chains = [nodes[:2500], nodes[2500:2998], nodes[2998:]]
    edge_rows = [
        edge for chain in chains for edge in zip(chain, chain[1:], strict=False)
    ]
    edges = graphs.symmetrize_edges(frame(edge_rows, "source long, target long"))
    component_by_node = dict(rows_of(graphs.connected_components(edges)))
    assert len(component_by_node) == 3000
    for chain in chains:
        (label,) = {component_by_node[node] for node in chain}
        assert label in chain


def test_friend_influence_solves_pagerank_equations(
    spark, odd_dir, adjacency, at_scale
):
    num_nodes = len(adjacency)
    degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        degrees > 0, adjacency / np.maximum(degrees, 1), 1 / num_nodes
    )
    ranks = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix, np.full(num_nodes, 0.15)
    )
    assert 0 in degrees and ranks.mean() == pytest.approx(1)
    expected = zip(USER_IDS, degrees, ranks, strict=True)
    assert_same_rows(users.friend_influence(spark, odd_dir), expected)


def test_rating_biases_minimize_regularized_error(spark, odd_dir):
    ratings = [review[1:4] for review in odd_tables.REVIEWS if None not in review[1:4]]
    ids = sorted(
        {("user", u) for u, _, _ in ratings} | {("business", b) for _, b, _ in ratings}
    )
    design = np.array(
        [[i in (("user", u), ("business", b)) for i in ids] for u, b, _ in ratings]
    )
    design = design.astype(float)
    stars = np.array([stars for _, _, stars in ratings])
    counts = design.sum(axis=0)
    biases = np.linalg.solve(
        design.T @ design + 0.2 * np.diag(counts), design.T @ (stars - stars.mean())
    )
    stats = zip(
        ids, counts, design.T @ stars / counts, stars.mean() + biases, strict=True
    )
    expected = [(*key, *metrics) for key, *metrics in stats]
    assert_same_rows(recommending.rating_biases(spark, odd_dir), expected)


def test_solver_iterations_do_not_shuffle_per_node_or_per_edge_rows(spark):
    nodes = spark.range(2_001).selectExpr("id AS node", "4D AS scale", "2D AS constant")
    ring_edges = spark.range(2_000).selectExpr(
        "id source", "(id + 1) % 2000 target", "1D weight"
    )

    def solve():
        solution = graphs.solve_on_graph(
            nodes, graphs.symmetrize_edges(ring_edges), dominance=0.5
        )
        assert_same_rows(
            solution, [*[(node, 1.0) for node in range(2_000)], (2_000, 0.5)]
        )

    shuffle_rows, _ = measure_shuffle_writes(spark, solve)
    assert 0 < shuffle_rows < 8 * 2_000


def test_solver_raises_on_divergent_system(frame):
    nodes = frame(
        [(1, 1.0, 1.0), (2, 1.0, 1.0)], "node long, scale double, constant double"
    )
    edges = graphs.symmetrize_edges(
        frame([(1, 2, 3.0)], "source long, target long, weight double")
    )
    with pytest.raises(ArithmeticError):
        graphs.solve_on_graph(nodes, edges, dominance=0.1)


@pytest.mark.parametrize(
    "query", [users.friend_circles, users.friend_influence, recommending.rating_biases]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows_of(query(spark, empty_dir)) == []
