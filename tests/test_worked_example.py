"""Test reports and summaries on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from starsift.analytics import insights, trending
from starsift.operators.distributions import impute_mean
from starsift.plans import places, reports, vocabulary
from starsift.sources.tables import Tables
from tests.support import assert_same_rows, write_tables

AS_OF = date(2019, 2, 28)
BAR_NAME = 'The "B", Bar'

TABLES = {
    "businesses": [
        ("b1", "Alpha", "Aston", 4.5, 120, 1),
        ("b2", BAR_NAME, "Aston", 4.5, 30, 0),
        ("b3", "Corner", "Brill", 2.0, 10, 1),
        ("b4", "Dock", None, 3.0, 5, 1),
        ("b5", "Edge", "Brill", 5.0, 3, 0),
    ],
    "checkins": [
        (
            "b1",
            "2018-02-28 09:00:00, 2018-03-01 09:30:00, 2018-03-11 02:30:00, 2019-03-01",
        ),
        ("b2", "2017-05-06 10:00:00, 2018-07-08 11:00:00,"),
        ("b3", None),
        ("b4", "2019-01-01 00:00:00"),
        ("b9", "2019-01-02 23:00:00, 2019-01-03 23:00:00"),
    ],
    "reviews": [
        ("r1", "u1", "b1", 5.0, "2019-02-01 12:00:00", '"Great" food!'),
        ("r2", "u2", "b1", 4.0, "2018-02-01 12:00:00", "Great café, I've loved it"),
        ("r3", "u3", "b1", 5.0, "2018-01-29 12:00:00", "great"),
        ("r4", "u1", "b2", 4.0, "2019-06-01 12:00:00", "good_food"),
        ("r5", "u2", "b2", 5.0, "2018-12-01", "!!!"),
        ("r6", "u3", "b3", 3.0, "2019-01-01 12:00:00", "Not good, didn't like"),
        ("r7", "u1", "b9", 4.0, "2019-01-01 12:00:00", "food"),
        ("r8", "u2", "b9", 4.0, "2019-01-02 12:00:00", ""),
        ("r9", "u3", "b4", 1.0, "2019-01-03 12:00:00", "bad bad food"),
        (None, "u3", "b1", 5.0, "2019-01-05 12:00:00", "the"),
    ],
    "user_profiles": [
        ("u1", 10, 4.0, "2018-12-31 23:59:59", "u2, u3"),
        ("u2", 2, 3.5, "2010-01-01 00:00:00", "None"),
        ("u3", 0, 1.0, "2019-01-01 00:00:00", ""),
        ("u4", 7, None, "2015-06-01 00:00:00", "u1"),
    ],
    "stop_words": [(word,) for word in ("i", "it", "not", "t", "the")],
}

POSITIVE_WORD_COUNTS = [("great", 3), ("", 2), ("food", 2)]
POSITIVE_WORD_COUNTS += [(word, 1) for word in ("caf", "good_food", "loved", "ve")]
NEGATIVE_WORD_COUNTS = [("bad", 2), ("didn", 1), ("food", 1), ("good", 1), ("like", 1)]

EXPECTED_ORDERED_ROWS = {
    reports.business_ranking: [
        ("Edge", "Brill", 5.0, 3),
        ("Alpha", "Aston", 4.5, 120),
        (BAR_NAME, "Aston", 4.5, 30),
        ("Dock", None, 3.0, 5),
        ("Corner", "Brill", 2.0, 10),
    ],
    reports.business_by_city: [("Aston", 2), ("Brill", 2), (None, 1)],
    reports.business_checkins: [
        ("Alpha", "Aston", 1, 120, 4.5, 4),
        (BAR_NAME, "Aston", 0, 30, 4.5, 2),
    ],
    reports.word_counts_positive: POSITIVE_WORD_COUNTS,
    reports.word_counts_negative: NEGATIVE_WORD_COUNTS,
}

EXPECTED_UNORDERED_ROWS = {
    reports.business_by_status: [(0, 2), (1, 3)],
    reports.checkin_peaks: [
        ("b1", "Aston", 2018, 3, 1, 9),
        ("b2", "Aston", 2017, 5, 6, 10),
        ("b4", None, 2019, 1, 1, 0),
        (None, None, 2019, 1, 2, 23),
    ],
    places.top_cities_by_businesses: [(1, "Aston", 2), (2, "Brill", 2), (3, None, 1)],
    places.top_cities_by_reviews: [(1, "Aston", 150), (2, "Brill", 13)],
    places.top_cities_by_checkins: [(1, "Aston", 6)],
    places.best_rated_cities: [(1, "Aston", 4.5, 75.0), (2, "Brill", 3.5, 6.5)],
    places.worst_rated_cities: [(1, "Brill", 3.5, 6.5), (2, "Aston", 4.5, 75.0)],
    places.city_top_businesses: [
        ("Aston", 1, "b1", "Alpha", 4.5, 120),
        ("Brill", 1, "b3", "Corner", 2.0, 10),
    ],
    places.status_share: [("closed", 2, 40.0), ("open", 3, 60.0)],
    places.status_averages: [("closed", 4.5, 2.0, 30.0), ("open", 4.5, 4.0, 120.0)],
    places.peak_time_distribution: [
        (unit, value, business_count, 6 * business_count)
        for unit, counts in {
            "year": {2017: 1, 2018: 1, 2019: 2},
            "month": {1: 2, 3: 1, 5: 1},
            "day": {1: 2, 2: 1, 6: 1},
            "hour": {0: 1, 9: 1, 10: 1, 23: 1},
        }.items()
        for value, business_count in counts.items()
    ],
    vocabulary.top_words: [
        (polarity, rank, *word_count)
        for polarity, word_counts in (
            ("positive", POSITIVE_WORD_COUNTS),
            ("negative", NEGATIVE_WORD_COUNTS),
        )
        for rank, word_count in enumerate(word_counts, start=1)
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("query", [*EXPECTED_ORDERED_ROWS, *EXPECTED_UNORDERED_ROWS])
def test_rows(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir),
        (EXPECTED_ORDERED_ROWS | EXPECTED_UNORDERED_ROWS)[query],
        query in EXPECTED_ORDERED_ROWS,
    )


def test_user_details(spark, data_dir):
    expected = [("u1", 10, 4.0, 1, 2), ("u2", 2, 3.5, 9, 1), ("u3", 0, 1.0, 0, 1)]
    assert_same_rows(reports.user_details(spark, data_dir, as_of=AS_OF), expected)


def test_trending_and_its_summaries(spark, data_dir):
    tables = Tables(spark, data_dir)
    rule = trending.TrendingRule(reviews_over=1, checkins_over=1)
    input_dfs = tables.businesses, tables.checkins, tables.reviews
    trending_df = trending.trending_businesses(*input_dfs, AS_OF, rule)
    assert_same_rows(
        impute_mean(trending_df, ["checkins"], "imputed").drop("name", "city"),
        [("b1", 2, 3.0, False), (None, 2, 2.0, False), ("b2", 2, 2.5, True)],
    )
    assert_same_rows(
        insights.filter_high_activity(trending_df, over=2),
        [("checkins", "b1", "Aston", 3)],
    )
