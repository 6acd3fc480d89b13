"""Tests that every named query with reference SQL returns the same rows as DuckDB."""

import pytest

from starsift.cli import get_named_queries
from starsift.plans import reports
from tests.support import assert_same_rows, run_sql, sql_of

ORDERED_QUERIES = {
    reports.business_ranking,
    reports.business_by_city,
    reports.business_checkins,
    reports.word_counts_positive,
    reports.word_counts_negative,
    reports.trending_businesses,
}

parametrize_queries = pytest.mark.parametrize(
    "query", list(filter(sql_of, get_named_queries().values()))
)


def assert_matches_sql(spark, query, data_dir):
    assert_same_rows(
        query(spark, data_dir),
        run_sql(sql_of(query), data_dir),
        query in ORDERED_QUERIES,
    )


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(spark, query, sample_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, odd_dir, at_scale, query
):
    assert_matches_sql(spark, query, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(spark, query, empty_dir)
