"""Queries for review text analysis."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import words
from starsift.analytics.insights import WORD_CLOUD_SIZE
from starsift.sources.tables import Tables


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 60 most frequent words per polarity for the positive and negative word clouds."""
    tables = Tables(spark, data_dir)
    return words.leading_words(
        words.word_counts(tables.reviews, tables.stop_words), WORD_CLOUD_SIZE
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent words per polarity in fixed memory."""
    tables = Tables(spark, data_dir)
    return words.approx_leading_words(tables.reviews, tables.stop_words)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that best distinguish positive from negative reviews, and vice versa."""
    tables = Tables(spark, data_dir)
    return words.distinctive_words(tables.reviews, tables.stop_words)


def city_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per city and review polarity."""
    tables = Tables(spark, data_dir)
    return words.city_top_words(tables.businesses, tables.reviews, tables.stop_words)


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top five tokens by TF-IDF."""
    tables = Tables(spark, data_dir)
    return words.business_keywords(tables.reviews, tables.stop_words)
