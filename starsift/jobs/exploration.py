"""Exploration job that computes the chart datasets from the nine saved reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import cities, insights
from starsift.analytics.insights import USER_FEATURES, USER_PAIRS
from starsift.concurrency import map_concurrently, once
from starsift.operators import distributions, regression
from starsift.sources import filesystem, report_files
from starsift.sources.csv_files import read_csv, write_csv
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize


def run_exploration_job(
    spark: SparkSession, report_dir: str, output_dir: str
) -> DataFrame:
    """Write each dataset to a CSV directory and return ``(dataset, row_count)`` as read back."""
    builders = _get_dataset_builders(spark, report_dir)

    def write_dataset(name: str) -> tuple[str, int]:
        df = builders[name]()
        path = filesystem.join(output_dir, name)
        write_csv(df, path)
        return name, read_csv(spark, path, df.schema).count()

    row_counts = map_concurrently(spark, write_dataset, builders)
    return literal_frame(spark, row_counts, "dataset string, row_count long")


def _get_dataset_builders(
    spark: SparkSession, report_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return a lazy builder for each dataset, since building some of them triggers Spark jobs."""

    def read(report: report_files.Report) -> DataFrame:
        return report.read(spark, report_dir)

    ranking = read(report_files.BUSINESS_RANKING)
    checkins = read(report_files.BUSINESS_CHECKINS)
    word_lists = read(report_files.POSITIVE_WORDS), read(report_files.NEGATIVE_WORDS)
    by_city = read(report_files.BUSINESS_BY_CITY)
    by_status = read(report_files.BUSINESS_BY_STATUS)
    trending = read(report_files.TRENDING)
    peaks = read(report_files.CHECKIN_PEAKS)
    users = once(
        lambda: materialize(read(report_files.USER_DETAILS).select(*USER_FEATURES))
    )
    user_counts = once(lambda: distributions.value_counts(users(), USER_FEATURES))
    trending_counts = once(lambda: insights.trending_value_counts(trending))
    return {
        "user_histograms": lambda: distributions.histogram_of_counts(user_counts()),
        "trending_histograms": lambda: distributions.histogram_of_counts(
            trending_counts()
        ),
        "trending_linear_fit": lambda: insights.trending_linear_fit(trending),
        "trending_high_activity": lambda: insights.filter_high_activity(trending),
        "top_cities_by_businesses": lambda: cities.top_cities_by_count(by_city),
        "top_cities_by_reviews": lambda: cities.top_cities_by_total(
            ranking, "review_count"
        ),
        "top_cities_by_checkins": lambda: cities.top_cities_by_total(
            checkins, "checkin_count"
        ),
        "best_rated_cities": lambda: cities.rank_cities_by_rating(ranking, best=True),
        "worst_rated_cities": lambda: cities.rank_cities_by_rating(ranking, best=False),
        "status_share": lambda: insights.status_share(by_status),
        "status_averages": lambda: insights.status_averages(checkins),
        "top_words": lambda: insights.top_words(*word_lists),
        "peak_time_distribution": lambda: insights.peak_time_distribution(peaks),
        "user_density_curves": lambda: distributions.density_of_counts(user_counts()),
        "trending_density_curves": lambda: distributions.density_of_counts(
            trending_counts()
        ),
        "user_correlation_matrix": lambda: regression.correlation_matrix(
            users(), USER_FEATURES
        ),
        "user_linear_fits": lambda: regression.linear_fits(users(), USER_PAIRS),
    }
