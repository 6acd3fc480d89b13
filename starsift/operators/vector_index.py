"""Two indexes that partition vectors into cells so that a search can prune most cells.

The items stay in a table with a ``cell`` column. An index holds only a few statistics per cell,
with at most about sqrt(n) cells for n items, and is serialized with each task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import parse_sort_keys
from starsift.functions.vectors import dot
from starsift.operators.arrays import (
    slice_batches_by_rows,
    register_pickle_by_value,
    to_matrix,
)
from starsift.operators.ranking import with_rank
from starsift.sources.scratch import materialize
from starsift.sources.sizing import cluster_by

register_pickle_by_value(__name__)

# Sample size for training the pivots: items per cell, and the overall cap.
_SAMPLE_PER_CELL, _MAX_SAMPLE = 32, 1_000_000
_TRAINING_STEPS = 6
_NEAREST_CELLS = 16
# Floating-point tolerance, so that a bound never prunes a true result.
_SLACK = 1e-7


class CellIndex(Protocol):
    """Selects the cells to probe. Masks have one row per query and one column per cell."""

    sizes: np.ndarray

    def promising(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return a mask of the cells to probe first, covering at least ``limits`` items, or all."""

    def reachable(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of all cells in which an item could score at least ``thresholds``."""


@dataclass(frozen=True)
class LengthBands:
    """Inner-product index: bands of doubling size, ordered by descending vector norm.

    No score exceeds the product of the two norms, so a high score among the high-norm items prunes
    all the low-norm ones (Teflioudi, Gemulla and Mykytiuk, 2015).
    """

    sizes: np.ndarray
    lengths: np.ndarray

    def leading(self, limit: int) -> list[int]:
        """Return the cells to probe first, which depend only on ``limit`` and not on the query."""
        return np.flatnonzero(
            self.promising(np.empty((1, 0)), np.array([limit]))
        ).tolist()

    def promising(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes < limits[:, None]

    def reachable(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        upper_bounds = np.outer(np.linalg.norm(queries, axis=1), self.lengths)
        return upper_bounds * (1 + _SLACK) >= thresholds[:, None]


@dataclass(frozen=True)
class PivotCells:
    """Cosine index for unit or zero vectors: each item is in its nearest pivot's Voronoi cell.

    A cell lies beyond the hyperplane halfway between its pivot and the query's nearest pivot, so it
    is pruned when that hyperplane is farther than the query's k-th neighbour (Lu et al., 2012).
    """

    pivots: np.ndarray
    sizes: np.ndarray

    def promising(self, queries: np.ndarray, limits: np.ndarray) -> np.ndarray:
        order = np.argsort(-_pivot_similarity(queries, self.pivots), axis=1)
        sizes = self.sizes[order]
        sorted_mask = sizes.cumsum(axis=1) - sizes < limits[:, None]
        sorted_mask[:, :_NEAREST_CELLS] = True
        mask = np.empty_like(sorted_mask)
        np.put_along_axis(mask, order, sorted_mask, axis=1)
        return mask

    def reachable(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        similarity = _pivot_similarity(queries, self.pivots)
        nearest = self.pivots[similarity.argmax(axis=1)]
        sq_dists = (nearest**2).sum(axis=1, keepdims=True) - 2 * _pivot_similarity(
            nearest, self.pivots
        )
        sq_radii = 2 - 2 * thresholds[:, None]
        bounds = np.sqrt(sq_dists.clip(0) * sq_radii.clip(0))
        return similarity.max(axis=1, keepdims=True) - similarity <= bounds + _SLACK


def by_length(items: DataFrame, cell_size: int) -> tuple[LengthBands, DataFrame]:
    """Return an inner-product index of ``(item, vector)`` rows, and the rows with ``cell`` added."""
    with_norms = items.withColumn("length", F.sqrt(dot("vector", "vector")))
    band = F.ceil(F.log2(F.ceil(F.col("rank") / cell_size)))
    indexed_items = materialize(
        with_rank(with_norms, parse_sort_keys("-length", "item")).withColumn(
            "cell", band
        )
    )
    band_stats = sorted(
        indexed_items.groupBy("cell").agg(F.count("*"), F.max("length")).collect()
    )
    _, sizes, max_norms = np.reshape(band_stats, (-1, 3)).T
    return LengthBands(sizes, max_norms), indexed_items


def by_pivot(
    items: DataFrame, cell_size: int | None = None
) -> tuple[PivotCells, DataFrame]:
    """Return a cosine index of ``(item, vector)`` rows, and the rows sorted by an added ``cell``.

    The default of sqrt(n) cells for n items balances the costs of selecting and scoring cells.
    """
    n = items.count()
    num_cells = min(
        math.ceil(n / cell_size if cell_size else math.sqrt(n)), _MAX_SAMPLE
    )
    sample_size = min(_SAMPLE_PER_CELL * num_cells, _MAX_SAMPLE)
    sample_key = F.xxhash64("item") / 2.0**64 + 0.5
    sample = (
        items.filter(sample_key * n <= 2 * sample_size)
        .orderBy(sample_key, "item")
        .select("vector")
    )
    pivots = _k_means(
        np.array([row.vector for row in sample.take(sample_size)]), num_cells
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches_by_rows(batches):
            nearest = _pivot_similarity(to_matrix(block["vector"]), pivots).argmax(
                axis=1
            )
            yield block.append_column("cell", pa.array(nearest))

    with_cells = items.mapInArrow(assign_cells, f"{items.schema.toDDL()}, cell long")
    indexed_items = materialize(
        cluster_by(with_cells, "cell").sortWithinPartitions("cell")
    )
    counts = dict(indexed_items.groupBy("cell").count().collect())
    return (
        PivotCells(
            pivots, np.array([counts.get(cell, 0) for cell in range(num_cells)])
        ),
        indexed_items,
    )


def _k_means(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Train pivots with Lloyd's algorithm, initialized from the first ``num_cells`` vectors."""
    pivots = sample[:num_cells].copy()
    for _ in range(_TRAINING_STEPS if num_cells else 0):
        blocks = np.array_split(sample, math.ceil(len(sample) / 512))
        nearest = np.concatenate(
            [_pivot_similarity(block, pivots).argmax(axis=1) for block in blocks]
        )
        sums = np.zeros_like(pivots)
        counts = np.bincount(nearest, minlength=num_cells)[:, None]
        np.add.at(sums, nearest, sample)
        np.divide(sums, counts, out=pivots, where=counts > 0)
    return pivots


def _pivot_similarity(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return -0.5 times the squared distance to each pivot, up to a constant per vector."""
    return vectors @ pivots.T - (pivots**2).sum(axis=1) / 2
