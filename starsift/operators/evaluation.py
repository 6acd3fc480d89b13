"""Exact classification and regression metrics, computed with DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import sum_or_zero
from starsift.operators.ranking import running_totals


def score_counts(
    scored_df: DataFrame, score_col: str, label_col: str = "positive"
) -> DataFrame:
    """Count ``rows`` and ``positives`` per distinct score, returned as ``threshold``."""
    return scored_df.groupBy(F.col(score_col).alias("threshold")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label_col) == 1).alias("positives")
    )


def precision_recall_curve(counts: DataFrame) -> DataFrame:
    """Compute precision and recall at each inclusive threshold in ``score_counts``.

    Scores are never binned, regardless of cardinality. Recall is null if there are no positives.
    """
    sum_exprs = {"selected": F.col("rows"), "true_positives": F.col("positives")}
    return running_totals(counts, [F.desc("threshold")], sum_exprs).select(
        "threshold",
        "selected",
        "true_positives",
        F.col("selected_total").alias("test_rows"),
        F.col("true_positives_total").alias("test_positives"),
        *precision_and_recall("true_positives_total"),
    )


def precision_and_recall(total_positives_col: str) -> list[Column]:
    """Derive precision and recall from ``true_positives``, ``selected`` and the total positives."""
    return [
        F.try_divide("true_positives", "selected").alias("precision"),
        F.try_divide("true_positives", total_positives_col).alias("recall"),
    ]


def roc_auc(counts: DataFrame) -> DataFrame:
    """Compute the total ``rows`` and the area under the ROC curve from ``score_counts``.

    ``auc`` is the probability that a positive row scores higher than a negative one, with ties
    counted as half. It is null unless both classes are present.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("rows") - positives
    cumulative = running_totals(counts, [F.asc("threshold")], {"outscored": negatives})
    u_statistic = F.sum(positives * (F.col("outscored") - negatives / 2))
    return cumulative.agg(
        sum_or_zero("rows").alias("rows"),
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
    )


def calibration(
    scored_df: DataFrame, score_col: str, label_col: str = "positive", bins: int = 10
) -> DataFrame:
    """Compute the calibration curve as ``(bin, rows, mean_score, positive_share)``.

    The range [0, 1] is split into equal-width bins numbered from 1. Empty bins are omitted.
    """
    bin_index = F.least(F.floor(F.col(score_col) * bins) + 1, F.lit(bins))
    return scored_df.groupBy(bin_index.alias("bin")).agg(
        F.count("*").alias("rows"),
        F.avg(score_col).alias("mean_score"),
        F.avg(label_col).alias("positive_share"),
    )


def regression_metrics(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Return aggregates for ``n``, label ``variance``, ``rmse`` and ``r2``; null if undefined.

    ``r2`` is relative to a baseline that always predicts the mean, so it can be negative.
    """
    error = F.col(label_col) - F.col(prediction_col)
    mean_squared_error = F.avg(error * error)
    variance = F.when(F.min(label_col) == F.max(label_col), 0.0).otherwise(
        F.var_pop(label_col)
    )
    return {
        "n": F.count("*"),
        "variance": variance,
        "rmse": F.sqrt(mean_squared_error),
        "r2": 1 - F.try_divide(mean_squared_error, variance),
    }
