"""Queries for city-level metrics and business activity over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import activity, checkins, cities, insights, reports
from starsift.plans import SNAPSHOT_DATE
from starsift.sources.tables import Tables


def top_cities_by_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by business count."""
    return cities.top_cities_by_count(
        reports.business_by_city(Tables(spark, data_dir).businesses)
    )


def top_cities_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by the total stored ``review_count`` of their businesses."""
    return cities.top_cities_by_total(
        Tables(spark, data_dir).businesses, "review_count"
    )


def top_cities_by_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by total check-in count."""
    tables = Tables(spark, data_dir)
    business_checkins = reports.business_checkins(tables.businesses, tables.checkins)
    return cities.top_cities_by_total(business_checkins, "checkin_count")


def best_rated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities whose businesses have the highest mean star rating."""
    return cities.rank_cities_by_rating(Tables(spark, data_dir).businesses, best=True)


def worst_rated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities whose businesses have the lowest mean star rating."""
    return cities.rank_cities_by_rating(Tables(spark, data_dir).businesses, best=False)


def city_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten open businesses in each city."""
    return cities.top_businesses(Tables(spark, data_dir).businesses)


def city_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Summarize businesses, ratings, check-ins and trending businesses in one row per city."""
    tables = Tables(spark, data_dir)
    return activity.city_scorecard(
        tables.businesses, tables.checkins, tables.reviews, as_of
    )


def approx_city_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct reviewer count for each city, per year and overall."""
    tables = Tables(spark, data_dir)
    return activity.approx_city_audience(tables.businesses, tables.reviews)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of open and closed businesses."""
    return insights.status_share(
        reports.business_by_status(Tables(spark, data_dir).businesses)
    )


def status_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open and closed businesses by mean stars, check-ins and reviews."""
    tables = Tables(spark, data_dir)
    return insights.status_averages(
        reports.business_checkins(tables.businesses, tables.checkins)
    )


def peak_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses by their peak check-in year, month, day of month and hour."""
    tables = Tables(spark, data_dir)
    peaks = reports.checkin_peaks(tables.businesses, tables.checkins)
    return insights.peak_time_distribution(peaks)


def checkin_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's check-ins by year, month, day of month and hour."""
    tables = Tables(spark, data_dir)
    return checkins.city_time_profile(tables.businesses, tables.checkins)


def business_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews, ratings and check-ins by business and month."""
    tables = Tables(spark, data_dir)
    return activity.monthly_activity(tables.checkins, tables.reviews)
