"""Reports that are updated incrementally from a stream of reviews."""

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics import trending, words
from starsift.analytics.activity import filter_valid_reviews
from starsift.analytics.reports import REPORTED_WORDS
from starsift.functions.ratings import is_positive
from starsift.sources.schemas import REVIEW
from starsift.sources.versioned import VersionedTable
from starsift.streaming.job import StreamJob
from starsift.streaming.keyed_table import KeyedTable, TotalsTable


class TrendingStream(StreamJob):
    """Maintains the trending report as of a fixed date, with static businesses and check-ins.

    Counts never decrease, so a business never leaves the report, and each batch upserts only the
    trending businesses that it has reviews for.
    """

    input_schema = REVIEW.schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        businesses: DataFrame,
        checkins: DataFrame,
        as_of: date,
        rule: trending.TrendingRule = trending.DEFAULT_RULE,
    ):
        super().__init__(
            spark, folder, as_of=as_of.isoformat(), **dataclasses.asdict(rule)
        )
        self.businesses = businesses
        self.checkins = checkins
        self.as_of = as_of
        self.rule = rule
        self.checkin_counts = VersionedTable(spark, self.path("recent_checkins"))
        self.report = KeyedTable(spark, self.path("trending"), "business_id")

    def prepare(self) -> None:
        if not self.checkin_counts.exists():
            counts = trending.recent_checkins(self.checkins, self.as_of, self.rule)
            self.checkin_counts.replace(counts)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return trending.filter_by_positive_review_count(
            stream_df, self.as_of, self.rule
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = self.checkin_counts.read()
        updates_df = trending.join_checkins_and_businesses(
            batch_df, counts, self.businesses, counts
        )
        self.report.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return trending.nullify_unknown_ids(self.report.read())


class WordCountStream(StreamJob):
    """Maintains the ``k`` most frequent words per polarity, with exact counts.

    Counts never decrease, so the new top k can only come from the previous top k and the words in
    the batch. The rest of the vocabulary stays untouched in Spark's state store.
    """

    input_schema = REVIEW.schema

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        k: int = REPORTED_WORDS,
    ):
        super().__init__(spark, folder, k=k)
        self.stop_words, self.k = stop_words, k
        self.leaders = VersionedTable(spark, self.path("leading_words"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return words.count_words_by_polarity(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = words.remove_stop_words(batch_df, self.stop_words)
        if self.leaders.exists():
            candidates = batch_df.unionByName(self.leaders.read())
            batch_df = candidates.groupBy("polarity", "word").agg(
                F.max("count").alias("count")
            )
        self.leaders.replace(
            words.leading_words(batch_df, self.k).drop("rank"), batch_id
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class DailyBalanceStream(StreamJob):
    """Maintains the review count, positive share and average stars per review date."""

    input_schema = REVIEW.schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(spark, self.path("days"), "day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        positive_count = F.count_if(is_positive())
        return (
            filter_valid_reviews(stream_df, "stars")
            .groupBy(F.to_date("written_at").alias("day"))
            .agg(
                F.count("*").alias("reviews"),
                positive_count.alias("positive_reviews"),
                (positive_count / F.count("*")).alias("positive_share"),
                F.avg("stars").alias("avg_stars"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class BusinessRatingStream(StreamJob):
    """Maintains review count and average stars per business, using each review's current version.

    The current version is the latest one, with ties broken by highest rating. The state holds each
    review's distinct versions, tagged with the timestamp of the batch they arrived in. This lets a
    batch compute deltas: it adds new current versions to the totals and retracts superseded ones.
    """

    input_schema = REVIEW.schema

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sums = [
            F.sum("review_count").alias("review_count"),
            F.sum("stars").alias("stars"),
            F.max("last_review_at").alias("last_review_at"),
        ]
        self.totals = TotalsTable(
            spark, self.path("business_totals"), "business_id", self.sums
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Spark checkpoints this timestamp with the batch, so it is unchanged on replay.
        batch_time = F.current_timestamp()
        reviews = (
            filter_valid_reviews(stream_df, "review_id", "business_id", "stars")
            .withColumn("seen_at", batch_time)
            .groupBy("business_id", "review_id")
            .agg(
                F.collect_set(F.struct("written_at", "stars", "seen_at")).alias(
                    "versions"
                )
            )
            .withColumn("now", batch_time)
        )
        current = F.array_max("versions")
        previous = F.array_max(
            F.filter("versions", lambda v: v["seen_at"] != F.col("now"))
        )
        return reviews.select(
            "business_id",
            previous.isNull().cast("long").alias("review_count"),
            (current["stars"] - F.coalesce(previous["stars"], F.lit(0.0))).alias(
                "stars"
            ),
            current["written_at"].alias("last_review_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df.groupBy("business_id").agg(*self.sums), batch_id)

    def result(self) -> DataFrame:
        avg_stars = (F.col("stars") / F.col("review_count")).alias("avg_stars")
        return self.totals.read().select(
            "business_id", "review_count", avg_stars, "last_review_at"
        )
