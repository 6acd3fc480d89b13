"""Summary statistics derived from the reports, used for exploratory charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.analytics.words import leading_words
from starsift.functions.times import TIME_UNITS
from starsift.operators import distributions, regression
from starsift.operators.aggregation import aggregate_rows

USER_FEATURES = ("review_count", "average_stars", "member_for", "friends")
# (x, y) pairs of user features for scatter plots.
USER_PAIRS = (
    ("review_count", "average_stars"),
    ("review_count", "member_for"),
    ("review_count", "friends"),
    ("average_stars", "member_for"),
    ("average_stars", "friends"),
    ("friends", "member_for"),
)
TRENDING_FEATURES = ("positive_reviews", "checkins")
# The number of words in a word cloud.
WORD_CLOUD_SIZE = 60

_STATUSES = {"closed": 0, "open": 1}


def status_share(status_counts: DataFrame) -> DataFrame:
    """Convert counts per ``is_open`` value to ``(status, count, pct)`` rows.

    Values other than 0 and 1 are reported as ``unknown``.
    """
    status = F.lit("unknown")
    for name, flag in _STATUSES.items():
        status = F.when(F.col("is_open") == flag, name).otherwise(status)
    count = F.col("count")
    status_aggs = [
        {
            "status": name,
            "count": F.sum(F.when(status == name, count)),
            "total": F.sum(count),
        }
        for name in (*_STATUSES, "unknown")
    ]
    # Use decimal arithmetic so halfway values are exact and round correctly.
    pct = F.round(count.cast("decimal(19)") * 100 / F.col("total"), 1)
    observed_statuses = aggregate_rows(status_counts, status_aggs).dropna()
    return observed_statuses.select("status", "count", pct.cast("double").alias("pct"))


def status_averages(business_checkins: DataFrame) -> DataFrame:
    """Average the check-in report's stars, check-ins and reviews by closed or open status."""

    def build_avg_exprs(flag: int) -> dict[str, Column]:
        return {
            f"avg_{column}": F.avg(F.when(F.col("is_open") == flag, F.col(column)))
            for column in ("stars", "checkin_count", "review_count")
        }

    status_aggs = [
        {"status": name, **build_avg_exprs(flag)} for name, flag in _STATUSES.items()
    ]
    return aggregate_rows(business_checkins, status_aggs)


def top_words(positive_words: DataFrame, negative_words: DataFrame) -> DataFrame:
    """Return the top words from both word reports as ``(polarity, rank, word, count)``."""
    positive = positive_words.withColumn("polarity", F.lit("positive"))
    negative = negative_words.withColumn("polarity", F.lit("negative"))
    return leading_words(positive.unionByName(negative), WORD_CLOUD_SIZE)


def filter_high_activity(
    trending: DataFrame, metrics: Sequence[str] = TRENDING_FEATURES, over: int = 100
) -> DataFrame:
    """Return ``(metric, business_id, city, value)`` for trending metric values above ``over``."""
    unpivoted = trending.unpivot(
        ["business_id", "city"], list(metrics), "metric", "value"
    )
    return unpivoted.filter(F.col("value") > over).select(
        "metric", "business_id", "city", "value"
    )


def peak_time_distribution(
    peaks: DataFrame, units: Sequence[str] = tuple(TIME_UNITS)
) -> DataFrame:
    """Count ``businesses`` in the peak report per ``(unit, value)``.

    ``checkins`` is the scale used by the peak charts: the number of report cells, six per business.
    For actual check-in counts, see ``checkins.city_time_profile``.
    """
    unknown = set(units) - set(TIME_UNITS)
    if unknown:
        raise ValueError(f"unknown time units: {sorted(unknown)}")
    return (
        peaks.unpivot([], list(units), "unit", "value")
        .groupBy("unit", "value")
        .agg(F.count("*").alias("businesses"))
        .withColumn("checkins", F.col("businesses") * len(peaks.columns))
    )


def trending_value_counts(trending: DataFrame) -> DataFrame:
    """Return value counts for both trending metrics, imputing missing check-ins with the mean."""
    imputed = distributions.impute_mean(
        trending.select(*TRENDING_FEATURES), ["checkins"]
    )
    return distributions.value_counts(imputed, TRENDING_FEATURES)


def trending_linear_fit(trending: DataFrame) -> DataFrame:
    """Fit a linear regression of check-ins on positive reviews, using rows with both values."""
    return regression.linear_fits(trending, [TRENDING_FEATURES])
