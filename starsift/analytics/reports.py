"""Build the business, check-in and user reports. Rows are sorted at write time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.analytics.checkins import peak_checkin_times
from starsift.analytics.trending import nullify_unknown_ids
from starsift.analytics.words import word_counts
from starsift.functions.columns import all_not_null, parse_sort_keys
from starsift.functions.lists import field_count
from starsift.functions.ratings import is_positive
from starsift.functions.times import TIME_UNITS, parse_time
from starsift.operators.joins import hot_keys, salted_join
from starsift.sources.schemas import USER

REPORTED_WORDS = 100


def business_ranking(businesses: DataFrame) -> DataFrame:
    """Select the name, city and stored ranking metrics for every business row."""
    return businesses.select("name", "city", "stars", "review_count")


def business_by_city(businesses: DataFrame) -> DataFrame:
    """Count business rows per city. Null and empty city names each form their own group."""
    return businesses.groupBy("city").count()


def business_by_status(businesses: DataFrame) -> DataFrame:
    """Count business rows per raw ``is_open`` value."""
    return businesses.groupBy("is_open").count()


def business_checkins(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Join each complete business row to the entry count of each matching check-in history row."""
    key = "business_id"
    report_columns = ["name", "city", "is_open", "review_count", "stars"]
    complete = businesses.select(key, *report_columns).filter(
        all_not_null(key, *report_columns)
    )
    checkin_counts = checkins.filter(all_not_null(key, "date")).select(
        key, field_count(F.col("date")).alias("checkin_count")
    )
    joined = salted_join(
        complete,
        checkin_counts,
        key,
        "inner",
        hot_keys(businesses, key),
        hot_keys(checkins, key),
    )
    return joined.select(*report_columns, "checkin_count")


def frequent_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    positive: bool,
    k: int = REPORTED_WORDS,
    empty_word: bool = True,
) -> DataFrame:
    """Return ``(word, count)`` for the top ``k`` words in either positive or negative reviews."""
    filtered_reviews = reviews.filter(is_positive() if positive else ~is_positive())
    counts = word_counts(filtered_reviews, stop_words, empty_word).select(
        "word", "count"
    )
    return counts.orderBy(*parse_sort_keys("-count", "word")).limit(k)


def user_details(
    users: DataFrame, as_of: date | None = None, no_friends_markers: Sequence[str] = ()
) -> DataFrame:
    """Return activity, tenure and friend count for each complete profile with a valid sign-up time.

    ``member_for`` is the difference in calendar years between sign-up and ``as_of`` (default:
    today). A placeholder such as ``None`` counts as one friend unless it is listed in
    ``no_friends_markers``. Columns outside the user schema are passed through.
    """
    signup_time = parse_time(F.col("member_since"))
    as_of_year = (as_of or date.today()).year
    valid_users = users.filter(all_not_null(*USER.columns) & signup_time.isNotNull())
    return valid_users.select(
        "user_id",
        "review_count",
        "average_stars",
        (as_of_year - F.year(signup_time)).cast("long").alias("member_for"),
        field_count(F.col("friends"), no_friends_markers).alias("friends"),
        *[column for column in users.columns if column not in USER.columns],
    )


def checkin_peaks(
    businesses: DataFrame, checkins: DataFrame, keep_unknown_ids: bool = False
) -> DataFrame:
    """Return the city and peak check-in year, month, day and hour for each matching business row.

    A business missing from ``businesses`` gets one row, with a null id unless ``keep_unknown_ids``
    is set.
    """
    key = "business_id"
    cities = businesses.select(key, "city", F.lit(True).alias("known"))
    with_city = salted_join(
        peak_checkin_times(checkins),
        cities,
        key,
        "left",
        right_hot=hot_keys(businesses, key),
    )
    report = with_city if keep_unknown_ids else nullify_unknown_ids(with_city)
    return report.select(key, "city", *TIME_UNITS)
