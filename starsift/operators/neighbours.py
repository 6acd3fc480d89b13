"""Top-k vector search that avoids scoring every pair.

The first pass probes each query's most promising index cells and uses its k-th best score as a
threshold (``floor``). The second pass probes only the remaining cells that could reach it, which
makes the search exact. Queries and items are joined in blocks of bounded size, each scored with one
matrix product. A block probed by many queries is replicated across several tasks.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.functions.columns import parse_sort_keys
from starsift.operators.arrays import (
    slice_batches_by_rows,
    register_pickle_by_value,
    to_lists,
    to_matrix,
)
from starsift.operators.joins import (
    HotKeys,
    filter_by_keys,
    rows_per_shard,
    salted_join,
)
from starsift.operators.ranking import top_k_per_group
from starsift.operators.vector_index import CellIndex, by_length, by_pivot
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize
from starsift.sources.sizing import is_small, shuffle_partitions

register_pickle_by_value(__name__)

CELL_SIZE = 512

_ITEMS_PER_BLOCK = 4_096
# Scoring a block for one query costs about as much as joining this many rows.
_ROWS_PER_PROBE = 16
# Floating-point tolerance between a matrix-product score and the same score computed pairwise.
_SCORE_SLACK = 1e-9
_MIN_COSINE = -1.0
_PLAN_SCHEMA = (
    "query string, vector array<double>, wanted long, cells array<long>, floor double"
)
_PROBE_SCHEMA = (
    "cell long, "
    "queries array<struct<query: string, vector: array<double>, wanted: long, floor: double>>"
)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` as ``(query, rank, item, score)``; ties go to the smaller ID.

    ``queries`` has ``(query, vector)`` and ``items`` has ``(item, vector)``, with unique string IDs
    and arrays of doubles. ``excluded`` lists ``(query, item)`` pairs to omit. The first pass uses
    the exclusions for the highest-norm items, and the second those for the remaining queries. A
    query over-fetches one item per exclusion, so its exclusions never have to fit in one row.
    """
    index, indexed_items = by_length(items, cell_size)
    # Covering 2 * k items gives every query a threshold, unless it excludes most of them.
    initial_cells = index.leading(2 * k)
    plans = queries.select(
        "query",
        "vector",
        F.lit(k).cast("long").alias("wanted"),
        F.lit(initial_cells).cast("array<long>").alias("cells"),
        F.lit(-math.inf).alias("floor"),
    )
    blocks = _ItemBlocks(indexed_items, index)

    def run_pass(plans: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        exclusions = materialize(filter_by_keys(excluded, keys, key).distinct())
        with_counts = plans.join(exclusions.groupBy("query").count(), "query", "left")
        adjusted = with_counts.withColumn(
            "wanted", k + F.coalesce("count", F.lit(0))
        ).drop("count")
        candidates = blocks.score(materialize(adjusted.sortWithinPartitions("cells")))
        return candidates.join(exclusions, ["query", "item"], "anti")

    first_pass = materialize(
        _top_k_per_query(
            run_pass(
                plans, indexed_items.filter(F.col("cell").isin(initial_cells)), "item"
            ),
            k,
        )
    )
    second_plans = _plan_second_pass(plans, first_pass, index, k)
    return _top_k_per_query(
        first_pass.drop("rank").unionByName(
            run_pass(second_plans, second_plans, "query")
        ),
        k,
    )


def top_cosine_neighbours(
    items: DataFrame, k: int, cell_size: int | None = None, exact: bool = True
) -> DataFrame:
    """Return each item's top ``k`` by cosine, including itself, as ``(query, rank, item, score)``.

    ``items`` has ``(item, vector)`` with unique string IDs and unit or zero vectors. In ten
    dimensions an ``exact`` search prunes few cells. An approximate search probes a fixed number of
    cells, so the cost per item grows with the square root of the item count. Both seed an item's
    threshold from the items stored next to it, so that most cells return no candidates for it.
    """
    index, indexed_items = by_pivot(items, cell_size)
    plans = indexed_items.mapInArrow(
        functools.partial(_plan_initial_cells, index, k), _PLAN_SCHEMA
    )
    blocks, first_plans = run_concurrently(
        items.sparkSession,
        lambda: _ItemBlocks(indexed_items, index),
        lambda: materialize(plans),
    )
    first_pass = _top_k_per_query(blocks.score(first_plans), k)
    # With fewer than k items, the first pass has already scored every pair.
    if not exact or index.sizes.sum() < k:
        return first_pass
    first_pass = materialize(first_pass)
    second_plans = _plan_second_pass(first_plans, first_pass, index, k)
    return _top_k_per_query(
        first_pass.drop("rank").unionByName(blocks.score(second_plans)), k
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(candidates, ["query"], parse_sort_keys("-score", "item"), k)


def _plan_second_pass(
    plans: DataFrame, first_pass: DataFrame, index: CellIndex, k: int
) -> DataFrame:
    """Materialize the second-pass plans. A query with fewer than ``k`` results has no threshold."""
    kth_scores = first_pass.filter(F.col("rank") == k).select("query", "score")
    threshold = F.coalesce("score", F.lit(-math.inf))
    bounded = (
        plans.join(kth_scores, "query", "left")
        .withColumn("floor", threshold)
        .drop("score")
    )
    remaining = bounded.sortWithinPartitions("cells").mapInArrow(
        functools.partial(_plan_remaining_cells, index), _PLAN_SCHEMA
    )
    return materialize(remaining.filter(F.size("cells") > 0))


class _ItemBlocks:
    """The items of each cell, hash-partitioned into numbered blocks of bounded size."""

    def __init__(self, indexed_items: DataFrame, index: CellIndex):
        counts = np.ceil(index.sizes / _ITEMS_PER_BLOCK).astype(int)
        starts = counts.cumsum() - counts
        self.blocks_of = [*map(range, starts, starts + counts)]
        spans = zip(range(len(counts)), starts, counts, strict=True)
        layout = literal_frame(
            indexed_items.sparkSession, spans, "cell long, start long, blocks long"
        )
        self.layout = F.broadcast(layout.filter(F.col("blocks") > 0))
        self.blocks = materialize(
            indexed_items.join(self.layout, "cell")
            .groupBy((F.col("start") + F.pmod(F.hash("item"), "blocks")).alias("block"))
            .agg(
                F.sort_array(F.collect_list(F.struct("item", "vector"))).alias("items")
            )
        )

    def score(self, plans: DataFrame) -> DataFrame:
        """Return the top ``(query, item, score)`` rows per block for materialized query plans."""
        probes = plans.mapInArrow(_group_queries_by_cell, _PROBE_SCHEMA)
        block = F.explode(F.sequence("start", F.col("start") + F.col("blocks") - 1))
        block_probes = probes.join(self.layout, "cell").select(
            block.alias("block"), "queries"
        )
        pairs = salted_join(
            block_probes, self.blocks, "block", left_hot=self._crowded(plans)
        )
        return pairs.mapInArrow(_score, "query string, item string, score double")

    def _crowded(self, plans: DataFrame) -> HotKeys:
        """Map each hot block (too many queries for one task) to the number of tasks it needs."""
        if is_small(plans):
            return {}
        required_tasks = F.ceil(
            F.count("*") * _ROWS_PER_PROBE / rows_per_shard(plans.sparkSession)
        )
        num_tasks = F.least(required_tasks, F.lit(shuffle_partitions(plans))).alias(
            "tasks"
        )
        cell_loads = (
            plans.select(F.explode("cells").alias("cell"))
            .groupBy("cell")
            .agg(num_tasks)
        )
        hot_cells = cell_loads.filter(F.col("tasks") > 1).collect()
        return {
            block: num_tasks
            for cell, num_tasks in hot_cells
            for block in self.blocks_of[cell]
        }


def _plan_initial_cells(
    index: CellIndex, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the first-pass plan for each normalized vector. The input is sorted by ``cell``.

    ``floor`` is the k-th highest cosine among the rows of the same batch that lie in the query's
    promising cells. Those rows are candidates too, so no lower score can be in the top k.
    """
    for batch in slice_batches_by_rows(batches, _ITEMS_PER_BLOCK):
        batch_vectors = to_matrix(batch["vector"])
        batch_cells = batch["cell"].to_numpy()
        for block in slice_batches_by_rows([batch]):
            vectors = to_matrix(block["vector"])
            limits = np.full(len(block), k)
            mask = index.promising(vectors, limits)
            thresholds = np.full(len(block), _MIN_COSINE)
            if k <= len(batch_vectors):
                cosines = np.where(
                    mask[:, batch_cells], vectors @ batch_vectors.T, _MIN_COSINE
                )
                thresholds = np.partition(cosines, -k, axis=1)[:, -k]
            mask &= index.reachable(vectors, thresholds)
            cells = to_lists(mask.nonzero()[1], mask.sum(axis=1))
            yield pa.record_batch(
                [block["item"], block["vector"], limits, cells, thresholds],
                names=["query", "vector", "wanted", "cells", "floor"],
            )


def _plan_remaining_cells(
    index: CellIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each query's ``cells`` with the unprobed cells that could reach its threshold."""
    for block in slice_batches_by_rows(batches):
        mask = index.reachable(to_matrix(block["vector"]), block["floor"].to_numpy())
        mask[block["cells"].value_parent_indices(), block["cells"].flatten()] = False
        cells = to_lists(mask.nonzero()[1], mask.sum(axis=1))
        yield block.set_column(block.schema.get_field_index("cells"), "cells", cells)


def _group_queries_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup each block of queries into one ``(cell, queries)`` row per probed cell."""
    for block in slice_batches_by_rows(batches):
        cell_ids = block["cells"].flatten().to_numpy()
        query_idx = (
            block["cells"].value_parent_indices().to_numpy()[np.argsort(cell_ids)]
        )
        cells, counts = np.unique(cell_ids, return_counts=True)
        queries = block.drop_columns("cells").to_struct_array().take(query_idx)
        yield pa.record_batch(
            [cells, to_lists(queries, counts)], names=["cell", "queries"]
        )


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks, yield every query's top ``wanted`` items that meet its threshold."""
    for batch in batches:
        for query_block, item_block in zip(
            batch["queries"], batch["items"], strict=True
        ):
            query_ids, query_vectors, limits, thresholds = query_block.values.flatten()
            item_ids, item_vectors = item_block.values.flatten()
            query_idx, item_idx, scores = _top_scoring_pairs(
                to_matrix(query_vectors),
                to_matrix(item_vectors),
                limits.to_numpy(),
                thresholds.to_numpy(),
            )
            yield pa.record_batch(
                [query_ids.take(query_idx), item_ids.take(item_idx), scores],
                names=["query", "item", "score"],
            )


def _top_scoring_pairs(
    queries: np.ndarray, items: np.ndarray, limits: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top pairs' query indices, item indices and scores. Ties go to the earlier item."""
    estimates = queries @ items.T
    thresholds = thresholds.copy()
    over_limit = np.flatnonzero((estimates >= thresholds[:, None]).sum(axis=1) > limits)
    thresholds[over_limit] = np.sort(estimates[over_limit], axis=1)[
        np.arange(len(over_limit)), -limits[over_limit]
    ]
    query_idx, item_idx = np.nonzero(
        estimates >= (thresholds - _SCORE_SLACK * (1 + abs(thresholds)))[:, None]
    )

    # Matrix-product rounding depends on position in the block, so rescore pairwise for stable ties.
    scores = (queries[query_idx] * items[item_idx]).sum(axis=1)
    order = np.lexsort((-scores, query_idx))
    ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_idx = order[ranks < limits[query_idx]]
    return query_idx[top_idx], item_idx[top_idx], scores[top_idx]
