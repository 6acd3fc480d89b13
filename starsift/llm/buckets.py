"""Compute connected components from hash buckets without enumerating all pairs in a bucket.

Members with the same bucket key are collected into a *tile*, a row with an array of members. The
caller verifies candidates within each tile and emits only enough edges to connect the matches.

An oversized bucket is split into chunks that are first verified independently. The split is salted
by bucket, so this pass already connects a cluster of near-duplicates, at a cost linear in its size.
Any missing edge must have an endpoint outside its bucket's largest component, so the second pass
joins only chunks of those members with the other chunks. No edge that affects connectivity is
lost, and no tile exceeds about two chunks.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import store
from starsift.operators.graphs import symmetrize_edges, connected_components
from starsift.operators.joins import lookup
from starsift.sources.scratch import release
from starsift.sources.sizing import shuffle_partitions

# Maps batches of sorted ``members`` to batches of ``(source, target)`` edges.
Verifier = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def find_verified_components(
    entries: DataFrame,
    oversized_buckets: DataFrame,
    node: Column,
    verify: Verifier,
    chunk_size: int,
) -> DataFrame:
    """Return materialized ``(node, component)`` rows for members that ``verify`` links to another.

    ``entries`` has ``(bucket, member)``, and ``node`` gives a member's node id.
    ``oversized_buckets`` has ``(bucket, chunks)`` for buckets that need multiple chunks of
    ``chunk_size``.
    """
    with_chunk_counts = lookup(entries, oversized_buckets, "bucket", "left")
    tiles = with_chunk_counts.groupBy(
        "bucket", _assign_chunk(F.coalesce("chunks", F.lit(1)), node)
    ).agg(_collect_members())
    components = _compute_components(
        _verify_edges(tiles.filter(F.size("members") > 1), verify)
    )
    if oversized_buckets.isEmpty():
        return components

    members = lookup(entries, oversized_buckets, "bucket", "semi").withColumn(
        "node", node
    )
    labelled = lookup(members, components, "node", "left")
    labelled = store(labelled.withColumn("component", F.coalesce("component", "node")))
    residual_edges = _verify_edges(_build_residual_tiles(labelled, chunk_size), verify)
    final_components = _compute_components(residual_edges.union(components))
    release(labelled, components)
    return final_components


def _build_residual_tiles(labelled: DataFrame, chunk_size: int) -> DataFrame:
    """Build tiles pairing each chunk outside a bucket's largest component with every other chunk.

    Members outside that component fill the bucket's first ``outer`` chunks, and members inside it
    fill the next ``inner`` chunks.
    """
    component_sizes = labelled.groupBy("bucket", "component").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / chunk_size).alias("outer"),
        F.ceil(F.max("count") / chunk_size).alias("inner"),
    )
    node, chunk, outer, inner = map(F.col, ("node", "chunk", "outer", "inner"))
    is_in_largest = F.col("component") == F.col("largest")
    chunk_id = F.when(is_in_largest, outer + _assign_chunk(inner, node)).otherwise(
        _assign_chunk(outer, node)
    )
    with_layout = lookup(labelled, store(layouts.filter(outer > 0)), "bucket")
    chunks = with_layout.groupBy("bucket", outer, inner, chunk_id.alias("chunk")).agg(
        _collect_members()
    )

    def build_join_side(
        df: DataFrame, first: Column, second: Column, alias: str
    ) -> DataFrame:
        keyed = df.select("bucket", first, second, "members").toDF(*join_keys, alias)
        # Tiles are small but expensive to verify, so AQE must not coalesce these partitions.
        return keyed.repartition(shuffle_partitions(df), *join_keys)

    join_keys = ["bucket", "first", "second"]
    later_chunk = F.explode(F.sequence(chunk + 1, outer + inner - 1))
    earlier_chunk = F.explode(F.sequence(F.lit(0), F.least(chunk, outer) - 1))
    left = build_join_side(chunks.filter(chunk < outer), chunk, later_chunk, "left")
    right = build_join_side(chunks.filter(chunk > 0), earlier_chunk, chunk, "right")
    return left.join(right, join_keys).select(
        F.sort_array(F.concat("left", "right")).alias("members")
    )


def _assign_chunk(num_chunks: Column, node: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", node), num_chunks)


def _collect_members() -> Column:
    return F.sort_array(F.collect_list("member")).alias("members")


def _verify_edges(tiles: DataFrame, verify: Verifier) -> DataFrame:
    return tiles.select("members").mapInArrow(verify, "source long, target long")


def _compute_components(edges: DataFrame) -> DataFrame:
    symmetric_edges = store(symmetrize_edges(edges).distinct())
    components = store(connected_components(symmetric_edges))
    release(symmetric_edges)
    return components
