"""Tests for partitioning and skew handling in keyword counting."""

from pyspark.sql import functions as F

from starsift.analytics.words import business_keywords
from starsift.operators.joins import HOT_KEY_SETTING
from starsift.sources.scratch import materialize
from starsift.sources.sizing import SMALL_INPUT_SETTING
from tests.support import assert_same_rows, rows_of


def make_skewed_reviews(spark, size):
    """Generate synthetic reviews: 10% for one business and nine for each of the others."""
    business_id_expr = "if(id % 10 = 0, 'busy', string(id div 10)) AS business_id"
    text_expr = "concat('word', id % 7, ' term', id % 97, ' ', md5(string(id))) AS text"
    return materialize(
        spark.range(size, numPartitions=4).selectExpr(business_id_expr, text_expr)
    )


def test_partition_size_stays_bounded_as_input_grows(spark, frame, configure):
    configure({SMALL_INPUT_SETTING: 32_000})

    def get_max_partition_rows(size):
        keywords_df = business_keywords(
            make_skewed_reviews(spark, size), frame([], "word string")
        )
        return max(
            count
            for _, count in rows_of(keywords_df.groupBy(F.spark_partition_id()).count())
        )

    assert get_max_partition_rows(20_000) < 2 * get_max_partition_rows(4_000)


def test_splitting_hot_key_does_not_change_keywords(spark, frame, configure):
    reviews = make_skewed_reviews(spark, 1_000)
    stop_words = frame([("word3",)], "word string")
    expected = business_keywords(reviews, stop_words).toArrow()
    configure({SMALL_INPUT_SETTING: -1, HOT_KEY_SETTING: 30})
    assert_same_rows(business_keywords(reviews, stop_words), expected)
