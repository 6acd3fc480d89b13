"""Evaluate the sentiment classifier overall, by business, over time and against a baseline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.analytics.activity import filter_valid_reviews
from starsift.functions.columns import all_not_null, sum_or_zero
from starsift.functions.times import month_label
from starsift.models.sentiment import score, train
from starsift.operators import evaluation
from starsift.operators.aggregation import aggregate_rows
from starsift.operators.split import DEFAULT_SPLIT, Split
from starsift.sources.scratch import materialize


def precision_recall_metrics(scored: DataFrame) -> DataFrame:
    """Compute precision and recall of the binary predictions at thresholds 0.0 and 1.0."""
    is_positive = F.col("positive") == 1
    thresholds = [
        {
            "threshold": threshold,
            "test_rows": F.count("*"),
            "test_positives": F.count_if(is_positive),
            "selected": F.count_if(F.col("prediction") >= threshold),
            "true_positives": F.count_if(
                is_positive & (F.col("prediction") >= threshold)
            ),
        }
        for threshold in (0.0, 1.0)
    ]
    counts = aggregate_rows(scored, thresholds)
    return counts.select("*", *evaluation.precision_and_recall("test_positives"))


def business_sentiment_gaps(scored: DataFrame) -> DataFrame:
    """Compute each business's mean predicted probability minus its share of positive ratings."""
    return (
        scored.filter(all_not_null("business_id"))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(F.col("positive") == 1).alias("positive_reviews"),
            F.count_if(F.col("prediction") == 1).alias("predicted_positive"),
            F.avg("probability").alias("mean_probability"),
        )
        .withColumn(
            "gap",
            F.col("mean_probability") - F.col("positive_reviews") / F.col("reviews"),
        )
    )


def backtest(labelled: DataFrame, cutoff: date) -> DataFrame:
    """Train on reviews before ``cutoff`` and return monthly precision and recall on the rest."""
    valid_reviews = filter_valid_reviews(labelled)
    is_before_cutoff = F.to_date("written_at") < F.lit(cutoff)
    is_positive = F.col("positive") == 1
    is_predicted_positive = F.col("prediction") == 1
    return (
        score(
            train(valid_reviews.filter(is_before_cutoff)),
            valid_reviews.filter(~is_before_cutoff),
        )
        .groupBy(month_label(F.col("written_at")).alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_positive).alias("positives"),
            F.count_if(is_predicted_positive).alias("selected"),
            F.count_if(is_positive & is_predicted_positive).alias("true_positives"),
        )
        .select("*", *evaluation.precision_and_recall("positives"))
    )


def business_baseline_curve(
    labelled: DataFrame, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Return the held-out precision-recall curve of a per-business positive-rate baseline.

    Reviews of unknown businesses fall back to the global training rate. One aggregation counts
    both training and test rows, which avoids joining reviews to their scores.
    """
    is_train = F.col("trains")
    is_positive = F.col("positive") == 1
    businesses = materialize(
        labelled.withColumn("trains", split.trains())
        .groupBy("business_id")
        .agg(
            F.count_if(is_train).alias("train_rows"),
            F.count_if(is_train & is_positive).alias("train_positives"),
            F.count_if(~is_train).alias("rows"),
            F.count_if(~is_train & is_positive).alias("positives"),
        )
    )
    (global_rate,) = businesses.agg(
        F.try_divide(F.sum("train_positives"), F.sum("train_rows"))
    ).first()
    business_rate = F.when(
        all_not_null("business_id"), F.try_divide("train_positives", "train_rows")
    )
    counts = (
        businesses.filter(F.col("rows") > 0)
        .groupBy(F.coalesce(business_rate, F.lit(global_rate)).alias("threshold"))
        .agg(
            sum_or_zero("rows").alias("rows"),
            sum_or_zero("positives").alias("positives"),
        )
    )
    return evaluation.precision_recall_curve(counts.filter(all_not_null("threshold")))
