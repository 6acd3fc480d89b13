"""Histograms, kernel density estimates and quantiles of numeric columns.

Nulls are ignored per column. Only one summary row per column is collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.columns import explode_records
from starsift.operators.aggregation import aggregate_rows
from starsift.operators.ranking import running_totals
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize
from starsift.sources.sizing import shuffle_partitions

MAX_BINS = 50

# Prevents rounding error from assigning a value on a bin edge to the lower bin.
_EDGE_SLACK = 1e-9
_NEGLIGIBLE_DENSITY = 1e-12
# Number of bandwidths that a density curve extends beyond the data range.
_TAIL_BANDWIDTHS = 3


def impute_mean(
    df: DataFrame, columns: Sequence[str], indicator_col: str | None = None
) -> DataFrame:
    """Cast ``columns`` to double and fill nulls with the column mean. All-null columns stay null.

    If ``indicator_col`` is given, add a column marking rows in which any value was imputed.
    """
    materialized = materialize(df)
    means = materialized.agg(
        *[F.avg(column).alias(column) for column in columns]
    ).first()
    imputed = {
        column: F.coalesce(column, F.lit(means[column])).cast("double")
        for column in columns
    }
    if indicator_col is not None:
        imputed[indicator_col] = F.lit(False)
        for column in columns:
            imputed[indicator_col] |= (
                F.col(column).isNull() & imputed[column].isNotNull()
            )
    return materialized.withColumns(imputed)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the ``count`` per ``(feature, value)``, where ``feature`` is a column name."""
    numeric_df = df.select(*[F.col(column).cast("double") for column in columns])
    values = numeric_df.unpivot([], list(columns), "feature", "value").dropna()
    return materialize(values.groupBy("feature", "value").count())


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute equal-width density histograms as ``(feature, bin, lo, hi, count, density)``.

    ``bins`` defaults to the Freedman-Diaconis (1981) rule on exact quartiles, capped at
    ``MAX_BINS``. Empty bins are included. A constant column has one bin with a null density.
    """
    return histogram_of_counts(value_counts(df, columns), bins)


def histogram_of_counts(counts: DataFrame, bins: int | None = None) -> DataFrame:
    """Compute :func:`histogram` from the output of :func:`value_counts`."""
    counts = running_totals(
        counts, [F.asc("value")], {"seen": F.col("count")}, ["feature"]
    )
    summaries = counts.groupBy("feature").agg(
        F.sum("count").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (_quantile(0.75) - _quantile(0.25)).alias("iqr"),
    )
    bin_specs = literal_frame(
        counts.sparkSession,
        [
            (s.feature, s.n, s.low, s.high, _bin_count(s, bins))
            for s in summaries.collect()
        ],
        "feature string, n long, low double, high double, bins long",
    ).withColumn("width", (F.col("high") - F.col("low")) / F.col("bins"))

    low = F.col("low")
    width = F.col("width")
    bin_index = F.col("bin")
    bin_counts = (
        counts.join(F.broadcast(bin_specs), "feature")
        .groupBy(
            "feature",
            _bin_index(F.col("value"), low, width, F.col("bins")).alias("bin"),
        )
        .agg(F.sum("count").alias("count"))
    )
    all_bins = bin_specs.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins")))
    count = F.coalesce("count", F.lit(0))
    return all_bins.join(bin_counts, ["feature", "bin"], "left").select(
        "feature",
        "bin",
        (low + (bin_index - 1) * width).alias("lo"),
        F.when(bin_index == F.col("bins"), F.col("high"))
        .otherwise(low + bin_index * width)
        .alias("hi"),
        count.alias("count"),
        F.try_divide(count, F.col("n") * width).alias("density"),
    )


def joint_histogram(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = MAX_BINS
) -> DataFrame:
    """Return the non-empty cells of each pair's 2D histogram: ``(x, y, x_bin, y_bin, count)``."""
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    values, summaries = materialize_with_stats(df, columns)
    binned = values.select(
        *[
            _bin_index(
                F.col(name),
                F.lit(s.low),
                (F.lit(s.high) - F.lit(s.low)) / bins,
                F.lit(bins),
            ).alias(name)
            for name, s in summaries.items()
        ]
    )
    cells = explode_records(
        {"x": x, "y": y, "x_bin": F.col(x), "y_bin": F.col(y)} for x, y in pairs
    )
    return binned.select(cells).dropna().groupBy("x", "y", "x_bin", "y_bin").count()


def density_curve(
    df: DataFrame, columns: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Estimate Gaussian kernel densities on a uniform grid as ``(feature, point, x, density)``.

    The bandwidth uses Scott's rule (1992). Each distinct value is evaluated once, weighted by its
    count. Columns with fewer than two distinct values are omitted.
    """
    return density_of_counts(value_counts(df, columns), num_points)


def density_of_counts(counts: DataFrame, num_points: int = 100) -> DataFrame:
    """Compute :func:`density_curve` from the output of :func:`value_counts`."""
    value, count = F.col("value"), F.col("count")
    means = counts.groupBy("feature").agg(
        (F.sum(count * value) / F.sum(count)).alias("mean")
    )
    counts_with_mean = counts.join(F.broadcast(means), "feature")
    summaries = counts_with_mean.groupBy("feature").agg(
        F.sum(count).alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(count * (value - F.col("mean")) ** 2).alias("squares"),
    )
    grid_rows = []
    for summary in summaries.collect():
        if summary.low != summary.high:
            bandwidth = math.sqrt(summary.squares / (summary.n - 1)) * summary.n ** (
                -1 / 5
            )
            start = summary.low - _TAIL_BANDWIDTHS * bandwidth
            step = (summary.high + _TAIL_BANDWIDTHS * bandwidth - start) / (
                num_points - 1
            )
            grid_rows.append((summary.feature, start, step, bandwidth, summary.n))
    grid = literal_frame(
        counts.sparkSession,
        grid_rows,
        "feature string, start double, step double, h double, n long",
    )

    x = F.col("start") + (F.col("point") - 1) * F.col("step")
    z = (x - value) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    density = F.sum(count * kernel)
    return (
        counts.join(F.broadcast(grid), "feature")
        .withColumn(
            "point", F.explode(F.sequence(F.lit(1), F.lit(num_points).cast("long")))
        )
        .groupBy("feature", "point")
        .agg(
            F.min(x).alias("x"),
            F.when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(feature, percent, n, value)`` in one pass, with rank error up to ``n / accuracy``."""
    fractions = [percent / 100 for percent in percentiles]
    sketches = [
        {
            "feature": name,
            "n": F.count(name),
            "values": F.percentile_approx(
                F.col(name).cast("double"), fractions, accuracy
            ),
        }
        for name in columns
    ]
    percent = F.get(F.lit(list(percentiles)), "place").cast("long")
    # A single task merges the sketches, so their count must scale with cluster size, not input size.
    return (
        aggregate_rows(df.coalesce(shuffle_partitions(df)), sketches)
        .select("feature", "n", F.posexplode("values").alias("place", "value"))
        .select("feature", percent.alias("percent"), "n", "value")
    )


def materialize_with_stats(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, Row]]:
    """Return ``columns`` materialized as doubles, and ``(n, low, high, mean, deviation)`` for each."""
    materialized = materialize(
        df.select(*[F.col(column).cast("double") for column in columns])
    )
    agg_funcs = {
        "n": F.count,
        "low": F.min,
        "high": F.max,
        "mean": F.avg,
        "deviation": F.stddev,
    }
    summaries = [
        F.struct(*[func(column).alias(name) for name, func in agg_funcs.items()]).alias(
            column
        )
        for column in columns
    ]
    return materialized, materialized.agg(*summaries).first().asDict()


def _quantile(fraction: float) -> Column:
    """Build an aggregate for the exact, linearly interpolated quantile over cumulative counts."""
    position = (F.col("seen_total") - 1) * fraction
    lower = F.min(F.when(F.col("seen") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("seen") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.min(position - F.floor(position))


def _bin_count(summary: Row, requested: int | None) -> int:
    if summary.low == summary.high:
        return 1
    if requested is not None:
        return requested
    if summary.iqr == 0:
        return min(math.isqrt(summary.n), MAX_BINS)
    ideal_width = 2 * summary.iqr * summary.n ** (-1 / 3)
    return math.ceil(min((summary.high - summary.low) / ideal_width, MAX_BINS))


def _bin_index(value: Column, low: Column, width: Column, bins: Column) -> Column:
    """Return the 1-based bin index. The last bin includes the maximum; zero width gives bin 1."""
    offset = F.floor(F.try_divide(value - low, width) + _EDGE_SLACK)
    return F.when(value.isNotNull(), F.least(1 + F.coalesce(offset, F.lit(0)), bins))
