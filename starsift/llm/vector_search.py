"""Exact top-k search by inner product on a vector-approximation file (Weber et al., 1998).

Each dimension is divided into equal-width cells, and a vector is quantized to its cell indices:
one byte per component. A search scans only the quantized vectors, which give a lower and an upper
bound on every score. It then rescores the remaining candidates with their exact vectors, highest
upper bound first, until no unscored candidate can reach the k-th score. (The distance is the
negated score, so ascending lower bounds on the distance are descending upper bounds on the score.)
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import all_not_null, parse_sort_keys
from starsift.llm.corpus import store, store_with_row_id
from starsift.operators.arrays import slice_batches_by_rows, register_pickle_by_value
from starsift.operators.joins import lookup
from starsift.operators.ranking import top_k_per_group
from starsift.sources.scratch import release

_VECTORS_PER_BLOCK = 65_536
_QUERIES_PER_BLOCK = 8_192
_QUERIES_PER_PRODUCT = 64

# Widens the bounds by far more than the rounding error of a sum of doubles.
_ROUNDING_SLACK = 1e-9


class QuantizationGrid(NamedTuple):
    """Cell c of dimension d covers ``width[d]`` integers starting at ``low[d] + c * width[d]``."""

    low: np.ndarray
    width: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """A vector index that supports searches for up to ``k`` results."""

    k: int
    grid: QuantizationGrid
    vectors: DataFrame
    approximations: DataFrame


def to_fixed_point(vector: str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_vector_index(
    vectors: DataFrame, k: int = 10, cells: int = 256
) -> VectorIndex:
    """Index ``(vec_id, vector)`` rows of integers, with up to 256 ``cells`` per dimension.

    Rows with a null id, vector or component are dropped, and the rest are deduplicated. Short
    vectors are zero-padded.
    """
    if not 1 <= cells <= 256:
        raise ValueError("the number of cells must fit one byte")
    # Bounds cannot distinguish identical vectors. Ties go to the smaller id, so only the first k
    # duplicates can appear in a result, or k + 1 when the query is one of them.
    duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible = (
        _filter_valid_vectors(vectors, "vec_id")
        .withColumn("place", duplicate_rank)
        .filter(F.col("place") <= k + 1)
    )
    exact_vectors = store_with_row_id(eligible.drop("place").distinct(), "row")

    components = exact_vectors.select(F.posexplode("vector"))
    ranges = sorted(components.groupBy("pos").agg(F.min("col"), F.max("col")).collect())
    grid = QuantizationGrid(
        np.array([low for _, low, _ in ranges], np.int64),
        np.array([(high - low) // cells + 1 for _, low, high in ranges], np.int64),
    )
    quantize = functools.partial(_quantize_vectors, grid=grid)
    approximations = exact_vectors.mapInArrow(
        quantize, "row long, vec_id long, cells binary"
    )
    return VectorIndex(k, grid, exact_vectors, store(approximations))


def search(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Return the top k ``(query_id, rank, vec_id, score)`` rows per ``(query_id, vector)`` query.

    A query never matches its own id, and ties go to the smaller ``vec_id``. With fewer than k
    candidates, all are returned. Queries are cleaned like indexed rows; different vectors with the
    same id are ranked separately. A score that exceeds 64 bits raises an overflow error.
    """
    queries = store_with_row_id(
        _filter_valid_vectors(queries, "query_id").distinct(), "query"
    )
    candidates = store(_find_candidates(index, queries))
    top_k = None
    batch_size = 2 * index.k
    while top_k is None or not candidates.isEmpty():
        batch = top_k_per_group(
            candidates, ["query"], parse_sort_keys("-ceiling", "row"), batch_size
        )
        scored = store(_exact_scores(batch.select("query", "row"), index, queries))
        merged = scored if top_k is None else scored.unionByName(top_k.drop("rank"))
        next_top_k = store(
            top_k_per_group(
                merged, ["query"], parse_sort_keys("-score", "vec_id"), index.k
            )
        )

        kth_scores = next_top_k.filter(F.col("rank") == index.k).select(
            "query", "score"
        )
        viable = lookup(candidates, kth_scores, "query").filter(
            F.col("ceiling") >= F.col("score")
        )
        remaining = store(viable.drop("score").join(scored, ["query", "row"], "anti"))
        release(candidates, scored)
        candidates = remaining
        top_k = next_top_k
        batch_size = 4 * batch_size
    return top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    typed = rows.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        all_not_null(id_column, "vector") & F.forall("vector", F.isnotnull)
    )


def _find_candidates(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Scan every pair of vector and query blocks for ``(query, row, ceiling)`` candidates."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_vector_blocks = max(
        parallelism, math.ceil(index.approximations.count() / _VECTORS_PER_BLOCK)
    )
    num_query_blocks = max(1, math.ceil(queries.count() / _QUERIES_PER_BLOCK))

    def hash_to_block(num_blocks: int, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def group_by_tile(rows: DataFrame, vector_block: Column, query_block: Column):
        tiled = rows.select(
            "*", vector_block.alias("across"), query_block.alias("down")
        )
        return tiled.groupBy("across", "down")

    grid, k = index.grid, index.k

    def scan_tile(cells: pa.Table, tile_queries: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query": pa.int64(), "row": pa.int64(), "ceiling": pa.float64()}
        )
        return pa.Table.from_batches(
            _scan_block(cells, tile_queries, grid, k) if len(cells) else [], schema
        )

    grouped_cells = group_by_tile(
        index.approximations,
        hash_to_block(num_vector_blocks, "row"),
        explode_block_ids(num_query_blocks),
    )
    grouped_queries = group_by_tile(
        queries,
        explode_block_ids(num_vector_blocks),
        hash_to_block(num_query_blocks, "query"),
    )
    return grouped_cells.cogroup(grouped_queries).applyInArrow(
        scan_tile, "query long, row long, ceiling double"
    )


def _exact_scores(
    pairs: DataFrame, index: VectorIndex, queries: DataFrame
) -> DataFrame:
    query_vectors = queries.withColumnRenamed("vector", "query_vector")
    joined = lookup(
        lookup(pairs, index.vectors, "row"), query_vectors, "query", probe=pairs
    )
    products = F.zip_with(
        "vector", "query_vector", lambda a, b: F.coalesce(a * b, F.lit(0))
    )
    score = F.aggregate(
        products, F.lit(0).cast("long"), lambda total, product: total + product
    )
    return joined.select("query", "row", "query_id", "vec_id", score.alias("score"))


def _quantize_vectors(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = (
            _to_padded_matrix(batch["vector"], len(grid.low)) - grid.low
        ) // grid.width
        packed = pa.array(
            [row.tobytes() for row in cells.astype(np.uint8)], pa.binary()
        )
        yield batch.select(["row", "vec_id"]).append_column("cells", packed)


def _scan_block(
    block: pa.Table, queries: pa.Table, grid: QuantizationGrid, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose upper bound is at least the block's k-th highest lower bound."""
    cells = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8)
    half_width = (grid.width - 1) / 2
    centres = (
        grid.low + half_width + cells.reshape(len(block), len(half_width)) * grid.width
    )
    max_error = half_width + _ROUNDING_SLACK * np.abs(centres).max(axis=0)
    row_ids = block["row"].to_numpy()
    vec_ids = block["vec_id"].to_numpy()
    effective_k = min(k, len(block))

    for query_batch in slice_batches_by_rows(
        queries.to_batches(), _QUERIES_PER_PRODUCT
    ):
        vectors = _to_padded_matrix(query_batch["vector"], len(half_width)).astype(
            np.float64
        )
        estimates = vectors @ centres.T
        margins = (np.abs(vectors) @ max_error)[:, None]
        is_not_self = query_batch["query_id"].to_numpy()[:, None] != vec_ids
        lower_bounds = np.where(is_not_self, estimates - margins, -np.inf)
        lower_bounds.partition(-effective_k, axis=1)
        upper_bounds = estimates + margins
        query_idx, row_idx = np.nonzero(
            is_not_self & (upper_bounds >= lower_bounds[:, [-effective_k]])
        )
        columns = [
            query_batch["query"].take(query_idx),
            row_ids[row_idx],
            upper_bounds[query_idx, row_idx],
        ]
        yield pa.record_batch(columns, names=["query", "row", "ceiling"])


def _to_padded_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert integer lists to a matrix, truncating or zero-padding each to ``dimensions``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


register_pickle_by_value(__name__)
