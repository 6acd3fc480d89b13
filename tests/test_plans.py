"""Tests that physical query plans are suitable for large inputs."""

import re

import pytest

from starsift.analytics import reports, trending
from starsift.plans import SNAPSHOT_DATE, places, upkeep, users, vocabulary
from starsift.sources import deliveries
from starsift.sources.schemas import REVIEW
from starsift.sources.tables import Tables
from tests.support import get_physical_plan


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "query",
    [
        places.city_scorecard,
        places.peak_time_distribution,
        places.checkin_time_profile,
        places.approx_city_audience,
        users.tenure_cohort_ratings,
        users.user_linear_fits,
        vocabulary.city_top_words,
        upkeep.json_field_types,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, odd_dir, at_scale, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_trending_pushes_down_filters_and_does_not_shuffle_dates(
    tables, at_scale, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(
        trending.trending_businesses(
            tables.businesses, tables.checkins, tables.reviews, SNAPSHOT_DATE
        )
    )
    assert (
        "GreaterThan(stars,3.0)" in plan
        and "GreaterThanOrEqual(date,2023-06-01)" in plan
    )
    assert "text:string" not in plan
    assert "business_id" in shuffled_columns(plan) and "date" not in shuffled_columns(
        plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, tables):
    assert re.search(
        r"row_number\(\), 60, Partial",
        get_physical_plan(vocabulary.top_words(spark, odd_dir)),
    )
    frequent_words_df = reports.frequent_words(
        tables.reviews, tables.stop_words, positive=True
    )
    assert "TakeOrderedAndProject" in get_physical_plan(frequent_words_df)


def test_delivery_json_is_parsed_once_despite_filters(tables):
    parsed_df = deliveries.parse_lines(tables.delivery_lines, REVIEW)
    latest_df = deliveries.latest_records(parsed_df, REVIEW)
    assert get_physical_plan(latest_df).count("from_json(") == 1
    assert "EqualTo(entity,review)" in get_physical_plan(latest_df)
