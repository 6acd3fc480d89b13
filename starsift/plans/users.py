"""Queries for user statistics, cohort analysis and the friend graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import activity, friends, reports
from starsift.analytics.insights import USER_FEATURES, USER_PAIRS
from starsift.operators import distributions, regression
from starsift.operators.bootstrap import bootstrap_bands
from starsift.plans import SNAPSHOT_DATE
from starsift.sources.tables import Tables

_QUANTILE_PERCENTS = (1, 25, 50, 75, 90, 99)


def user_histograms(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute density histograms of users' review count, mean stars, tenure and friend count."""
    return distributions.histogram(
        _build_user_details(spark, data_dir, as_of), USER_FEATURES
    )


def user_density_curves(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute kernel density estimates of the four user features."""
    return distributions.density_curve(
        _build_user_details(spark, data_dir, as_of), USER_FEATURES
    )


def approx_user_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute approximate quartiles and tail percentiles of the four user features."""
    details_df = _build_user_details(spark, data_dir, as_of)
    return distributions.approx_quantiles(details_df, USER_FEATURES, _QUANTILE_PERCENTS)


def user_correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the Pearson correlation matrix of the four user features."""
    return regression.correlation_matrix(
        _build_user_details(spark, data_dir, as_of), USER_FEATURES
    )


def user_linear_fits(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Fit a least-squares regression for each of the six user feature pairs."""
    return regression.linear_fits(
        _build_user_details(spark, data_dir, as_of), USER_PAIRS
    )


def user_fit_bootstrap_band(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Bootstrap 95% confidence bands for the regressions of the six user feature pairs."""
    return bootstrap_bands(_build_user_details(spark, data_dir, as_of), USER_PAIRS)


def user_joint_histograms(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute a 2D histogram for each of the six user feature pairs."""
    return distributions.joint_histogram(
        _build_user_details(spark, data_dir, as_of), USER_PAIRS
    )


def tenure_cohort_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts and ratings by sign-up year cohort and tenure."""
    tables = Tables(spark, data_dir)
    return activity.tenure_cohorts(tables.user_profiles, tables.reviews)


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's degree and connected component in the friend graph."""
    return friends.find_friend_components(
        friends.build_friend_graph(Tables(spark, data_dir).user_profiles)
    )


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the friend graph."""
    return friends.influence(
        friends.build_friend_graph(Tables(spark, data_dir).user_profiles)
    )


def _build_user_details(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return reports.user_details(Tables(spark, data_dir).user_profiles, as_of)
