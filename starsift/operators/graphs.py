"""Iterative algorithms on undirected graphs, implemented with joins and aggregations.

A graph is a DataFrame of ``(source, target)`` edges between integer node ids, with each edge listed
in both directions. Results are checkpointed to shared storage every few iterations, which bounds
recomputation after an executor failure.
"""

import itertools
import math
import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.blocks import UpdateRule, in_tiles
from starsift.operators.joins import hot_keys, lookup, repeated_lookup, salted_join
from starsift.sources.scratch import materialize, release

# Number of hops to search for a node's representative before contracting the graph.
_HOPS_PER_CONTRACTION = 4
_ITERATIONS_PER_CHECKPOINT = 8


def with_node_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique integer ``node`` key, cheaper to shuffle than natural keys."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` edge and its reverse, preserving all other columns."""
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_cols = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse)), *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge; ``component`` is a member's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    nearby node with the smallest hash, producing a smaller graph for the next iteration. The number
    of contractions is logarithmic in component size, even for a path graph.
    """
    mappings = []
    for iteration in itertools.count():
        representatives = _find_local_representatives(edges, iteration)
        mappings.append(representatives)
        links = edges.filter(F.col("source") < F.col("target"))
        hot_nodes = hot_keys(edges, "source")
        for endpoint in ("source", "target"):
            links = salted_join(
                links,
                representatives.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                left_hot=hot_nodes,
            )
        cross_edges = links.filter(F.col("new_source") != F.col("new_target"))
        contracted = cross_edges.select("new_source", "new_target").toDF(
            "source", "target"
        )
        previous_edges = edges
        edges = materialize(symmetrize_edges(contracted).distinct())
        if iteration:
            release(previous_edges)
        if edges.isEmpty():
            break

    components = mappings.pop().toDF("node", "component")
    for representatives in reversed(mappings):
        merged = lookup(
            representatives, components.toDF("leader", "component"), "leader", "left"
        )
        components = merged.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``: the minimum-hash node within a few hops, including itself."""
    min_hash_leader = F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias(
        "leader"
    )
    endpoint = F.explode(F.array("source", "target"))
    candidates = edges.select(F.col("source").alias("node"), endpoint.alias("leader"))
    with repeated_lookup(edges, "source") as join_edges:
        for _ in range(_HOPS_PER_CONTRACTION - 1):
            representatives = (
                candidates.groupBy("node").agg(min_hash_leader).toDF("source", "leader")
            )
            candidates = join_edges(representatives).select(
                endpoint.alias("node"), "leader"
            )
        return materialize(candidates.groupBy("node").agg(min_hash_leader))


def solve_on_graph(
    nodes: DataFrame, edges: DataFrame, dominance: float, tolerance: float = 1e-10
) -> DataFrame:
    """Solve ``scale * value = constant + sum(weight * neighbour's value)`` for every node.

    Takes ``nodes`` as ``(node, scale, constant)`` and returns ``(node, value)``. ``edges`` must
    have a symmetric ``weight`` and no self-loops. The system must be diagonally dominant: each
    node's absolute weights sum to at most ``dominance * scale``, with ``0 < dominance < 1``. The
    residual then bounds the error, and iteration continues until every value is guaranteed to be
    within ``tolerance``, relative to the largest absolute value if that exceeds 1.

    Uses Jacobi iteration with momentum (Golub and Varga, 1961), which needs a third as many
    iterations as plain Jacobi. Edges stay cached in blocks, so each iteration shuffles only the
    serialized node values.
    """
    momentum = 2 / (1 + math.sqrt(1 - dominance**2))

    def update(
        sums: np.ndarray, node_states: np.ndarray, constants: np.ndarray
    ) -> np.ndarray:
        (value, previous), (scale, constant) = node_states, constants
        residual = (sums[0] + constant - scale * value) / scale
        return np.array(
            [previous + momentum * (value + residual - previous), value, residual]
        )

    jacobi_rule = UpdateRule(np.multiply, update, shown=1, kept=2)
    canonical_edges = edges.filter(F.col("source") < F.col("target"))
    links = materialize(canonical_edges.select("source", "target", "weight"))
    states = nodes.selectExpr("node", "array(0D, 0D) AS state")
    value = F.col("state")[0]
    residual = F.col("state")[2]

    # Enough iterations to reach double precision, even without momentum.
    max_iterations = math.ceil(math.log(sys.float_info.epsilon, dominance))
    with in_tiles(links, nodes.select("node", "scale", "constant")) as (blocks,):
        release(links)
        for _ in range(0, max_iterations, _ITERATIONS_PER_CHECKPOINT):
            messages = blocks.send(jacobi_rule, states)
            for _ in range(_ITERATIONS_PER_CHECKPOINT - 1):
                messages = blocks.relay(jacobi_rule, messages)
            previous_states, states = states, materialize(
                blocks.receive(jacobi_rule, messages)
            )
            release(previous_states)
            maxima = states.agg(F.max(F.abs(residual)), F.max(F.abs(value)))
            max_residual, max_value = maxima.toDF("worst", "largest").fillna(0).first()
            if max_residual / (1 - dominance) <= tolerance * max(max_value, 1):
                return states.select("node", value.alias("value"))
    raise ArithmeticError(
        f"a residual of {max_residual:g} is left after {max_iterations} sweeps"
    )
