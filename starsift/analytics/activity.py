"""Activity metrics aggregated by business and month, by city and by sign-up cohort."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.analytics.checkins import checkin_events
from starsift.analytics.cities import business_cities, filter_nonempty_city
from starsift.analytics.trending import (
    DEFAULT_RULE,
    TrendingRule,
    filter_by_positive_review_count,
)
from starsift.functions.columns import (
    all_not_null,
    prevent_filter_pushdown,
    sum_or_zero,
)
from starsift.functions.lists import field_count
from starsift.functions.ratings import is_positive
from starsift.functions.times import month_label, parse_time
from starsift.operators.joins import lookup

# Relative standard deviation of the approximate distinct user count.
_DISTINCT_COUNT_RSD = 0.0175


def filter_valid_reviews(reviews: DataFrame, *required: str) -> DataFrame:
    """Return reviews with a valid date (parsed as ``written_at``) and no nulls in ``required``."""
    non_null = reviews.filter(all_not_null("date", *required))
    parsed = non_null.withColumn(
        "written_at", prevent_filter_pushdown(parse_time(F.col("date")))
    )
    return parsed.dropna(subset="written_at")


def monthly_activity(checkins: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review counts, average stars and check-in counts per business and active month."""
    join_keys = ["business_id", "month"]
    monthly_reviews = (
        filter_valid_reviews(reviews, "business_id")
        .groupBy("business_id", F.trunc("written_at", "month").alias("month"))
        .agg(
            F.count("*").alias("reviews"),
            F.count_if(is_positive()).alias("positive_reviews"),
            F.avg("stars").alias("avg_stars"),
        )
    )
    monthly_checkins = (
        checkin_events(checkins)
        .groupBy("business_id", F.trunc("checked_in_at", "month").alias("month"))
        .agg(F.count("*").alias("checkins"))
    )
    return (
        monthly_reviews.join(monthly_checkins, join_keys, "full")
        .fillna(0, ["reviews", "positive_reviews", "checkins"])
        .withColumn("month", month_label(F.col("month")))
    )


def city_scorecard(
    businesses: DataFrame,
    checkins: DataFrame,
    reviews: DataFrame,
    as_of: date | None = None,
    rule: TrendingRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the business, check-in and trending report totals for each non-empty city name.

    Inputs are pre-aggregated by business, so duplicate keys are handled by multiplying counts
    instead of fanning out the join.
    """
    is_complete = all_not_null("name", "stars", "review_count", "is_open")
    business_totals = (
        filter_nonempty_city(businesses)
        .groupBy("city", "business_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_complete).alias("complete_rows"),
            F.count_if(F.col("is_open") == 1).alias("open_rows"),
            F.count("stars").alias("rated_rows"),
            F.sum("stars").alias("stars"),
            F.sum("review_count").alias("review_count"),
        )
    )
    entry_counts = checkins.groupBy("business_id").agg(
        F.sum(field_count(F.col("date"))).alias("entries")
    )
    trending = filter_by_positive_review_count(reviews, as_of or date.today(), rule)
    return (
        business_totals.join(entry_counts, "business_id", "left")
        .join(trending, "business_id", "left")
        .groupBy("city")
        .agg(
            F.sum("rows").alias("businesses"),
            F.sum("open_rows").alias("open_businesses"),
            F.try_divide(F.sum("stars"), F.sum("rated_rows")).alias("avg_stars"),
            sum_or_zero("review_count").alias("review_count"),
            sum_or_zero(F.col("complete_rows") * F.col("entries")).alias(
                "checkin_count"
            ),
            F.count("positive_reviews").alias("trending"),
        )
    )


def tenure_cohorts(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review volume and ratings by ``signup_year`` and years of membership."""
    signups = (
        users.groupBy("user_id")
        .agg(
            F.year(F.min(parse_time(F.col("member_since"))))
            .cast("long")
            .alias("signup_year")
        )
        .dropna()
    )
    yearly_user_totals = (
        filter_valid_reviews(reviews, "user_id", "stars")
        .groupBy("user_id", F.year("written_at").alias("year"))
        .agg(
            F.count("*").alias("written"),
            F.sum("stars").alias("stars"),
            F.count_if(is_positive()).alias("positive"),
        )
    )
    review_count = F.sum("written")
    return (
        yearly_user_totals.join(signups, "user_id")
        .groupBy(
            "signup_year", (F.col("year") - F.col("signup_year")).alias("member_for")
        )
        .agg(
            review_count.alias("reviews"),
            F.count("*").alias("reviewers"),
            (F.sum("stars") / review_count).alias("avg_stars"),
            (F.sum("positive") / review_count).alias("positive_share"),
        )
    )


def approx_city_audience(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews and approximate distinct reviewers per city and ``period`` (year or ``all``).

    The estimate uses a fixed-size HyperLogLog sketch and is unaffected by duplicates or row order.
    """
    valid_reviews = filter_valid_reviews(reviews, "user_id", "business_id").select(
        "business_id", "user_id", F.year("written_at").alias("year")
    )
    with_city = lookup(
        valid_reviews, business_cities(businesses), "business_id", probe=reviews
    )
    period = F.coalesce(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("all"))
    return (
        with_city.groupingSets([["city", "year"], ["city"]], "city", "year")
        .agg(
            F.count("*").alias("reviews"),
            F.approx_count_distinct("user_id", _DISTINCT_COUNT_RSD).alias("reviewers"),
        )
        .select("city", period.alias("period"), "reviews", "reviewers")
    )
