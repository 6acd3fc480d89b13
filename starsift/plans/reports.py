"""Queries for the nine reports. Each writes its report as CSV, reads it back and returns it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import reports, trending
from starsift.plans import SNAPSHOT_DATE
from starsift.sources import report_files
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import Tables


def business_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all businesses by stored stars, then by stored review count, both descending."""
    report_df = reports.business_ranking(Tables(spark, data_dir).businesses)
    return _publish_report(report_files.BUSINESS_RANKING, report_df, output)


def business_by_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the businesses in each city."""
    report_df = reports.business_by_city(Tables(spark, data_dir).businesses)
    return _publish_report(report_files.BUSINESS_BY_CITY, report_df, output)


def business_by_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count open and closed businesses."""
    report_df = reports.business_by_status(Tables(spark, data_dir).businesses)
    return _publish_report(report_files.BUSINESS_BY_STATUS, report_df, output)


def business_checkins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each business with its lifetime check-in count."""
    tables = Tables(spark, data_dir)
    report_df = reports.business_checkins(tables.businesses, tables.checkins)
    return _publish_report(report_files.BUSINESS_CHECKINS, report_df, output)


def word_counts_positive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 100 most frequent words in reviews with more than three stars."""
    tables = Tables(spark, data_dir)
    report_df = reports.frequent_words(tables.reviews, tables.stop_words, positive=True)
    return _publish_report(report_files.POSITIVE_WORDS, report_df, output)


def word_counts_negative(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 100 most frequent words in reviews with three stars or fewer."""
    tables = Tables(spark, data_dir)
    report_df = reports.frequent_words(
        tables.reviews, tables.stop_words, positive=False
    )
    return _publish_report(report_files.NEGATIVE_WORDS, report_df, output)


def user_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return each user's stored review statistics, years of membership and friend count."""
    report_df = reports.user_details(Tables(spark, data_dir).user_profiles, as_of)
    return _publish_report(report_files.USER_DETAILS, report_df, output)


def trending_businesses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return businesses with over 50 recent positive reviews, and their recent check-in counts."""
    tables = Tables(spark, data_dir)
    report_df = trending.trending_businesses(
        tables.businesses, tables.checkins, tables.reviews, as_of
    )
    return _publish_report(report_files.TRENDING, report_df, output)


def checkin_peaks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each business's peak check-in year, month, day of month and hour."""
    tables = Tables(spark, data_dir)
    report_df = reports.checkin_peaks(tables.businesses, tables.checkins)
    return _publish_report(report_files.CHECKIN_PEAKS, report_df, output)


def _publish_report(
    report: report_files.Report, rows: DataFrame, output: str | None
) -> DataFrame:
    spark = rows.sparkSession
    report_dir = output or new_scratch_path(spark, "reports")
    report.write(rows, report_dir)
    return report.sorted(report.read(spark, report_dir))
