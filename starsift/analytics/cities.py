"""Rank cities and the businesses within them. City names are compared without normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import all_not_null, parse_sort_keys, sum_or_zero
from starsift.operators.ranking import top_k, top_k_per_group

# Round means to this precision so floating-point summation order cannot affect the ranking.
_MEAN_DECIMALS = 6


def filter_nonempty_city(df: DataFrame) -> DataFrame:
    """Return rows whose city is neither null nor empty."""
    return df.filter(F.col("city") != "")


def business_cities(businesses: DataFrame) -> DataFrame:
    """Return one ``(business_id, city)`` row per business, using its minimum non-empty city."""
    valid_businesses = filter_nonempty_city(businesses).filter(
        all_not_null("business_id")
    )
    return valid_businesses.groupBy("business_id").agg(F.min("city").alias("city"))


def top_cities_by_count(city_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ``(city, count)`` rows by count, including null and empty city names."""
    return top_k(city_counts, parse_sort_keys("-count", "city"), k)


def top_cities_by_total(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by the sum of ``column``, excluding null and empty city names."""
    totals = (
        filter_nonempty_city(df).groupBy("city").agg(sum_or_zero(column).alias(column))
    )
    return top_k(totals, parse_sort_keys(f"-{column}", "city"), k)


def rank_cities_by_rating(
    businesses: DataFrame, best: bool = True, k: int = 10
) -> DataFrame:
    """Return the top or bottom ``k`` cities by mean stars, excluding null and empty city names.

    Ties are broken by higher mean review count. Both means are unweighted averages over businesses,
    with no minimum number of businesses per city.
    """
    means = (
        filter_nonempty_city(businesses)
        .groupBy("city")
        .agg(F.avg("stars").alias("stars"), F.avg("review_count").alias("review_count"))
    )
    stars = F.round("stars", _MEAN_DECIMALS)
    sort_keys = [
        stars.desc_nulls_last() if best else stars.asc_nulls_last(),
        F.round("review_count", _MEAN_DECIMALS).desc_nulls_last(),
        F.asc("city"),
    ]
    return top_k(means, sort_keys, k)


def top_businesses(businesses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` open businesses per city, excluding null and empty city names.

    Business ids are deduplicated within each city, keeping the highest-ranked row.
    """
    sort_keys = parse_sort_keys("-stars", "-review_count", "business_id", "name")
    candidates = (
        filter_nonempty_city(businesses)
        .filter((F.col("is_open") == 1) & F.col("business_id").isNotNull())
        .select("city", "business_id", "name", "stars", "review_count")
    )
    deduped = top_k_per_group(candidates, ["city", "business_id"], sort_keys, 1).drop(
        "rank"
    )
    return top_k_per_group(deduped, ["city"], sort_keys, k)
