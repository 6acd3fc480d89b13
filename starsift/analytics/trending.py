"""Identify trending businesses by recent positive reviews and report their recent check-ins."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.analytics.checkins import checkin_events
from starsift.functions.columns import (
    all_not_null,
    prevent_filter_pushdown,
    parse_sort_keys,
)
from starsift.functions.lists import fields
from starsift.functions.ratings import is_positive
from starsift.functions.times import (
    is_on_or_after,
    month_end,
    parse_time,
    get_lookback_start,
)
from starsift.operators.joins import hot_keys, salted_join
from starsift.operators.ranking import with_rank


@dataclass(frozen=True)
class TrendingRule:
    """Lookback windows (whole months) and exclusive count thresholds for reviews and check-ins."""

    review_months: int = 13
    checkin_months: int = 12
    reviews_over: int = 50
    checkins_over: int = 5


DEFAULT_RULE = TrendingRule()


def trending_businesses(
    businesses: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    as_of: date | None = None,
    rule: TrendingRule = DEFAULT_RULE,
    keep_unknown_ids: bool = False,
) -> DataFrame:
    """Return trending businesses as ``(business_id, name, city, positive_reviews, checkins)``.

    ``as_of`` defaults to today, and events after it also count as recent. Businesses with too few
    recent check-ins are kept with null ``checkins``. Those missing from ``businesses`` get a null
    id unless ``keep_unknown_ids`` is set.
    """
    as_of = as_of or date.today()
    report = join_checkins_and_businesses(
        filter_by_positive_review_count(reviews, as_of, rule),
        recent_checkins(checkins, as_of, rule),
        businesses,
        checkin_probe=checkins,
    )
    return report.drop("known") if keep_unknown_ids else nullify_unknown_ids(report)


def filter_by_positive_review_count(
    reviews: DataFrame, as_of: date, rule: TrendingRule
) -> DataFrame:
    """Return businesses whose recent ``positive_reviews`` count exceeds the rule's threshold.

    ``reviews`` may be a streaming DataFrame.
    """
    return (
        _filter_positive_since(reviews, get_lookback_start(as_of, rule.review_months))
        .groupBy("business_id")
        .agg(F.count("*").alias("positive_reviews"))
        .filter(F.col("positive_reviews") > rule.reviews_over)
    )


def recent_checkins(checkins: DataFrame, as_of: date, rule: TrendingRule) -> DataFrame:
    """Return the recent check-in count for each history row that exceeds the rule's threshold.

    Each history is reduced to its count before any shuffle.
    """
    start = get_lookback_start(as_of, rule.checkin_months)
    recent_entries = F.filter(
        fields(F.col("date")), lambda entry: is_on_or_after(entry, start)
    )
    count = prevent_filter_pushdown(F.size(recent_entries).cast("long"))
    counts = checkins.filter(all_not_null("date")).select(
        "business_id", count.alias("checkins")
    )
    return counts.filter(F.col("checkins") > rule.checkins_over)


def join_checkins_and_businesses(
    review_counts: DataFrame,
    checkin_counts: DataFrame,
    businesses: DataFrame,
    checkin_probe: DataFrame,
) -> DataFrame:
    """Left join review counts to all matching check-in counts and business rows.

    ``known`` is null when no business row matches. ``checkin_probe`` is used to detect hot keys on
    the check-in side.
    """
    key = "business_id"
    checkin_hot_keys = hot_keys(checkin_probe, key)
    counts = salted_join(
        review_counts, checkin_counts, key, "left", right_hot=checkin_hot_keys
    )
    details = businesses.select(key, "name", "city", F.lit(True).alias("known"))
    joined = salted_join(
        counts, details, key, "left", checkin_hot_keys, hot_keys(businesses, key)
    )
    return joined.select(key, "name", "city", "positive_reviews", "checkins", "known")


def nullify_unknown_ids(df: DataFrame) -> DataFrame:
    """Set ``business_id`` to null where ``known`` is not true, then drop the ``known`` column."""
    known_id = F.when(F.col("known"), F.col("business_id"))
    return df.withColumn("business_id", known_id).drop("known")


def trending_history(
    checkins: DataFrame,
    reviews: DataFrame,
    month_ends: Sequence[date],
    rule: TrendingRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute a ranked trending snapshot for each date in ``month_ends`` in one pass over the data.

    Returns ``(as_of, business_id, positive_reviews, checkins, rank)``. Unlike
    :func:`trending_businesses`, this excludes events after ``as_of`` and aggregates across all of a
    business's check-in history rows.
    """
    if not month_ends or any(day != month_end(day) for day in month_ends):
        raise ValueError("month_ends must be one or more last days of a month")
    positive = _filter_positive_since(
        reviews, get_lookback_start(min(month_ends), rule.review_months)
    )
    review_counts = _rolling_window_counts(
        positive,
        parse_time(F.col("date")),
        month_ends,
        rule.review_months,
        rule.reviews_over,
    )
    checkin_counts = _rolling_window_counts(
        checkin_events(checkins),
        F.col("checked_in_at"),
        month_ends,
        rule.checkin_months,
        rule.checkins_over,
    )
    snapshots = review_counts.withColumnRenamed("count", "positive_reviews").join(
        checkin_counts.withColumnRenamed("count", "checkins"),
        ["as_of", "business_id"],
        "left",
    )
    return with_rank(
        snapshots,
        parse_sort_keys("-checkins", "-positive_reviews", "business_id"),
        ["as_of"],
    )


def _filter_positive_since(reviews: DataFrame, start: date) -> DataFrame:
    has_ids = all_not_null("review_id", "business_id")
    return reviews.filter(
        has_ids & is_positive() & is_on_or_after(F.col("date"), start)
    )


def _rolling_window_counts(
    events: DataFrame,
    event_time: Column,
    month_ends: Sequence[date],
    months: int,
    threshold: int,
) -> DataFrame:
    """Sum monthly counts per business over rolling windows, keeping totals above ``threshold``."""
    monthly_counts = events.groupBy(
        "business_id", F.last_day(event_time).alias("month")
    ).count()
    age_months = F.months_between("as_of", "month")
    return (
        monthly_counts.withColumn("as_of", F.explode(F.lit(sorted(set(month_ends)))))
        .filter((age_months >= 0) & (age_months < months))
        .groupBy("as_of", "business_id")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > threshold)
    )
