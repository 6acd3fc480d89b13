"""Single-pass correlations and least-squares regressions between numeric columns.

Nulls are dropped pairwise: each pair of columns uses the rows in which both have a value.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import records, explode_records
from starsift.sources.literals import literal_frame

Pairs = Sequence[tuple[str, str]]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``corr`` for each ordered ``(col_a, col_b)``; null if either is constant."""
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    correlation = _correlation()
    on_diagonal = (F.col("x") == F.col("y")) & correlation.isNotNull()
    symmetric_pairs = records(
        {"col_a": F.col(a), "col_b": F.col(b)} for a, b in ("xy", "yx")
    )
    return _moments(df, pairs).select(
        F.inline(F.array_distinct(symmetric_pairs)),
        F.when(on_diagonal, 1.0).otherwise(correlation).alias("corr"),
    )


def linear_fits(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Regress ``y`` on ``x`` per pair: ``(x, y, n, slope, intercept, r2, resid_se, x_mean, sxx)``.

    The standard error of the fit at ``v`` is ``resid_se * sqrt(1 / n + (v - x_mean) ** 2 / sxx)``.
    Undefined statistics are null.
    """
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    residual_ss = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    has_residuals = slope.isNotNull() & (F.col("n") > 2)
    return _moments(df, pairs).select(
        "x",
        "y",
        "n",
        slope.alias("slope"),
        (F.col("y_mean") - slope * F.col("x_mean")).alias("intercept"),
        F.pow(_correlation(), 2).alias("r2"),
        F.when(has_residuals, F.sqrt(residual_ss / (F.col("n") - 2))).alias("resid_se"),
        "x_mean",
        "sxx",
    )


def _correlation() -> Column:
    pearson_r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    has_variance = (F.col("sxx") > 0) & (F.col("syy") > 0)
    return F.when(has_variance, F.greatest(F.least(pearson_r, F.lit(1.0)), F.lit(-1.0)))


def _moments(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Return one row per pair with its count, means and centred sums of squares and products."""
    points = explode_records(
        {"pair": pair_id, "u": F.col(x).cast("double"), "v": F.col(y).cast("double")}
        for pair_id, (x, y) in enumerate(pairs)
    )
    # A null placeholder per pair guarantees an output row even when the pair has no data.
    placeholders = literal_frame(
        df.sparkSession,
        [(pair_id, None, None) for pair_id in range(len(pairs))],
        "pair int, u double, v double",
    )

    def sum_of_squares(column: str) -> Column:
        # Detect constant columns with min == max, since rounding could leave a tiny variance.
        is_constant = F.min(column) == F.max(column)
        return F.when(is_constant, 0.0).otherwise(F.var_pop(column) * F.count("u"))

    x_cols, y_cols = zip(*pairs, strict=True)
    return (
        df.select(points)
        .dropna()
        .unionByName(placeholders)
        .groupBy("pair")
        .agg(
            F.count("u").alias("n"),
            F.avg("u").alias("x_mean"),
            F.avg("v").alias("y_mean"),
            sum_of_squares("u").alias("sxx"),
            sum_of_squares("v").alias("syy"),
            F.regr_sxy("v", "u").alias("sxy"),
        )
        .withColumns(
            {
                "x": F.get(F.lit(list(x_cols)), "pair"),
                "y": F.get(F.lit(list(y_cols)), "pair"),
            }
        )
    )
