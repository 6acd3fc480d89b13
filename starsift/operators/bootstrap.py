"""Bootstrap confidence bands for least-squares lines, computing all resamples in one pass.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row gets an independent,
Poisson-distributed weight in each resample. Each task can therefore resample its own partition
and emit only weighted partial sums.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import all_not_null
from starsift.operators.arrays import (
    slice_batches_by_rows,
    register_pickle_by_value,
    to_matrix,
)
from starsift.operators.distributions import materialize_with_stats
from starsift.operators.regression import Pairs
from starsift.sources.sizing import shuffle_partitions

register_pickle_by_value(__name__)

# Weighted sufficient statistics for a linear fit, with u = x - mean(x) and v = y.
_SUM_COLUMNS = ("n", "su", "sv", "suu", "suv")
# Treat a resample's x as constant if its variance is within rounding error of its mean square.
_CONSTANT_RATIO = 1e-12
_BAND_SCHEMA = "x string, y string, point long, x_value double, fitted double, lo double, hi double"


class _PairSpec(NamedTuple):
    """The names and indices of a column pair, with the range and mean of ``x``."""

    x: str
    y: str
    x_place: int
    y_place: int
    x_low: float
    x_high: float
    x_mean: float


def bootstrap_bands(
    df: DataFrame,
    pairs: Pairs,
    resamples: int = 1_000,
    num_points: int = 100,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return each pair's linear fit and percentile band: ``(x, y, point, x_value, fitted, lo, hi)``.

    The points span the range of ``x``. Rows with a null in any of the named columns are dropped,
    and pairs with a constant ``x`` are omitted.
    """
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    values, stats = materialize_with_stats(df.filter(all_not_null(*columns)), columns)
    axes = [
        _PairSpec(
            x,
            y,
            columns.index(x),
            columns.index(y),
            stats[x].low,
            stats[x].high,
            stats[x].mean,
        )
        for x, y in pairs
        if stats[x].low != stats[x].high
    ]

    # Duplicate rows can share one draw, since a sum of independent Poisson variables is Poisson.
    row_counts = (
        values.groupBy(F.array(*columns).alias("row"))
        .count()
        .repartition(shuffle_partitions(values), "row")
        .sortWithinPartitions("row")
    )
    resample_partition = functools.partial(
        _compute_resample_sums, axes, resamples, seed
    )
    schema = "pair long, resample long, " + ", ".join(
        f"{name} double" for name in _SUM_COLUMNS
    )
    return (
        row_counts.mapInArrow(resample_partition, schema)
        .groupBy("pair", "resample")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .groupBy("pair")
        .applyInArrow(
            lambda sums: _compute_band(sums, axes, num_points, confidence_level),
            _BAND_SCHEMA,
        )
    )


def _compute_resample_sums(
    axes: list[_PairSpec], resamples: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums per pair and resample. Resample 0 is the original data."""
    sums = np.zeros((len(axes), resamples + 1, len(_SUM_COLUMNS)))
    for batch in slice_batches_by_rows(batches):
        rows = to_matrix(batch["row"])
        counts = batch["count"].to_numpy()
        # Seed from the data so that task retries produce the same draws.
        rng = np.random.default_rng([seed, *rows[0].view(np.uint32)])
        draws = rng.poisson(counts, (resamples, len(counts)))
        weights = np.vstack([counts, draws], dtype=np.float64)
        for pair_index, spec in enumerate(axes):
            u = rows[:, spec.x_place] - spec.x_mean
            v = rows[:, spec.y_place]
            sums[pair_index] += weights @ np.column_stack(
                [np.ones_like(u), u, v, u * u, u * v]
            )
    if sums.any():
        columns = [
            *np.indices(sums.shape[:2]).reshape(2, -1),
            *sums.reshape(-1, len(_SUM_COLUMNS)).T,
        ]
        yield pa.record_batch(columns, names=["pair", "resample", *_SUM_COLUMNS])


def _compute_band(
    sums: pa.Table, axes: list[_PairSpec], num_points: int, confidence_level: float
) -> pa.Table:
    """Compute a pair's fitted line and confidence band from one row of sums per resample."""
    spec = axes[sums["pair"][0].as_py()]
    n, su, sv, suu, suv = (
        sums.sort_by("resample")[name].to_numpy() for name in _SUM_COLUMNS
    )
    denominator = n * suu - su * su
    has_variance = denominator > _CONSTANT_RATIO * n * suu
    slopes = (n * suv - su * sv)[has_variance] / denominator[has_variance]
    fitted_at_mean = (sv[has_variance] - slopes * su[has_variance]) / n[has_variance]

    x_values = np.linspace(spec.x_low, spec.x_high, num_points)
    lines = fitted_at_mean[:, None] + np.outer(slopes, x_values - spec.x_mean)
    lo, hi = np.quantile(
        lines[1:], [(1 - confidence_level) / 2, (1 + confidence_level) / 2], axis=0
    )
    labels = {
        "x": [spec.x] * num_points,
        "y": [spec.y] * num_points,
        "point": np.arange(1, num_points + 1),
    }
    return pa.table(
        {**labels, "x_value": x_values, "fitted": lines[0], "lo": lo, "hi": hi}
    )
