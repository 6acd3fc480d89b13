"""Friend graph construction, connected components and PageRank.

Nodes are the distinct non-null user ids. Two users share an undirected edge if either lists the
other as a friend. Entries that match no user are ignored, and edges are deduplicated.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.lists import fields
from starsift.operators import graphs
from starsift.operators.joins import lookup
from starsift.sources.scratch import materialize


class FriendGraph(NamedTuple):
    """A graph with ``members`` as ``(node, user_id, linked_friends)`` and symmetric ``edges``."""

    members: DataFrame
    edges: DataFrame


def build_friend_graph(users: DataFrame) -> FriendGraph:
    """Build and materialize a graph from the users' delimited friend lists."""
    profiles = users.filter(F.col("user_id").isNotNull())
    nodes = graphs.with_node_ids(profiles.select("user_id").distinct())
    sources = lookup(profiles, nodes.toDF("user_id", "source"), "user_id")
    raw_edges = lookup(
        _explode_friends(sources),
        nodes.toDF("friend", "target"),
        "friend",
        probe=_explode_friends(profiles),
    )
    non_loop_edges = raw_edges.filter(F.col("source") != F.col("target")).select(
        "source", "target"
    )
    edges = materialize(graphs.symmetrize_edges(non_loop_edges).distinct())

    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("linked_friends")
    )
    members = nodes.join(degrees, "node", "left").fillna(0, ["linked_friends"])
    return FriendGraph(materialize(members), edges)


def find_friend_components(graph: FriendGraph) -> DataFrame:
    """Label each user with the minimum user id and the size of their connected component."""
    components = graphs.connected_components(graph.edges)
    members = materialize(
        graph.members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min("user_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    with_stats = lookup(members, component_stats, "component")
    return with_stats.select("user_id", "linked_friends", "circle_id", "circle_size")


def influence(graph: FriendGraph, damping: float = 0.85) -> DataFrame:
    """Compute each user's PageRank, scaled to a mean of 1.

    Dangling nodes (users without edges) distribute their rank uniformly. They all converge to the
    same closed-form ``base_rank``, so the solver only runs on nodes with edges, computing the rank
    that each contributes per outgoing edge.
    """
    has_edges = F.col("linked_friends") > 0
    (dangling_fraction,) = graph.members.agg(F.avg((~has_edges).cast("int"))).first()
    base_rank = (1 - damping) / (1 - damping * (dangling_fraction or 0.0))
    connected_nodes = graph.members.filter(has_edges).select(
        "node",
        F.col("linked_friends").alias("scale"),
        F.lit(base_rank).alias("constant"),
    )
    edges = graph.edges.withColumn("weight", F.lit(damping))
    rank_per_edge = graphs.solve_on_graph(connected_nodes, edges, dominance=damping)
    rank = F.coalesce(F.col("value") * F.col("linked_friends"), F.lit(base_rank))
    ranked = graph.members.join(rank_per_edge, "node", "left")
    return ranked.select("user_id", "linked_friends", rank.alias("influence"))


def _explode_friends(profiles: DataFrame) -> DataFrame:
    """Explode each friend list into one row per entry, with the trimmed value in ``friend``."""
    exploded = profiles.withColumn("friend", F.explode(fields(F.col("friends"))))
    return exploded.withColumn("friend", F.trim("friend")).drop("friends")
