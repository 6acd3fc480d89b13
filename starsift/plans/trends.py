"""Statistics and history of the trending businesses."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import insights
from starsift.analytics.insights import TRENDING_FEATURES
from starsift.analytics.trending import trending_businesses
from starsift.functions.times import month_end
from starsift.jobs.updates import backfill_trending
from starsift.operators import distributions
from starsift.operators.bootstrap import bootstrap_bands
from starsift.plans import SNAPSHOT_DATE
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import Tables


def trending_high_activity(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return trending businesses whose recent check-in or positive review count exceeds 100."""
    return insights.filter_high_activity(_build_trending_report(spark, data_dir, as_of))


def trending_impute_mean(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Impute missing check-in counts in the trending report with the column mean."""
    return distributions.impute_mean(
        _build_trending_report(spark, data_dir, as_of), ["checkins"], "imputed"
    )


def trending_histograms(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute density histograms of trending businesses' positive reviews and check-ins."""
    counts_df = insights.trending_value_counts(
        _build_trending_report(spark, data_dir, as_of)
    )
    return distributions.histogram_of_counts(counts_df)


def trending_density_curves(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute kernel density estimates of trending businesses' positive reviews and check-ins."""
    counts_df = insights.trending_value_counts(
        _build_trending_report(spark, data_dir, as_of)
    )
    return distributions.density_of_counts(counts_df)


def trending_linear_fit(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Fit a least-squares regression of recent check-ins on recent positive reviews."""
    return insights.trending_linear_fit(_build_trending_report(spark, data_dir, as_of))


def trending_fit_bootstrap_band(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Bootstrap a 95% confidence band for the regression of check-ins on positive reviews."""
    return bootstrap_bands(
        _build_trending_report(spark, data_dir, as_of), [TRENDING_FEATURES]
    )


def trending_joint_histogram(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute a 2D histogram of check-ins against positive reviews."""
    return distributions.joint_histogram(
        _build_trending_report(spark, data_dir, as_of), [TRENDING_FEATURES]
    )


def trending_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Backfill the trending rankings for the last twelve month ends up to ``as_of``."""
    tables = Tables(spark, data_dir)
    month_ends = [
        month_end(as_of + timedelta(days=1), offset) for offset in range(1, 13)
    ]
    table_dir = output or new_scratch_path(spark, "trending-history")
    return backfill_trending(tables.checkins, tables.reviews, month_ends, table_dir)


def _build_trending_report(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return trending_businesses(
        tables.businesses, tables.checkins, tables.reviews, as_of
    )
