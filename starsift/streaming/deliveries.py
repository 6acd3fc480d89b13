"""Streaming jobs that incrementally update tables from delivered JSON lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics.checkins import checkin_events, peaks
from starsift.analytics.reports import user_details
from starsift.models import sentiment
from starsift.sources import deliveries
from starsift.sources.schemas import CHECKIN, DELIVERY_LINES, REVIEW, USER, Entity
from starsift.sources.sizing import ensure_parallelism
from starsift.sources.versioned import VersionedFolder, VersionedTable
from starsift.streaming.job import StreamJob, read_landing_stream
from starsift.streaming.keyed_table import KeyedTable


class DeliveryLog:
    """An entity's accepted records, deduplicated by export time and line digest.

    Deduplicating against the log itself avoids accumulating streaming state. A redelivered line
    keeps its export time, so only the partitions for a batch's export days need to be read.
    """

    def __init__(self, spark: SparkSession, path: str, entity: Entity):
        self.table = VersionedTable(spark, path, partition_by="export_day")
        self.entity = entity

    def unseen(self, parsed_df: DataFrame) -> DataFrame:
        """Return the distinct accepted records that are not already in the log."""
        accepted_df = deliveries.accepted(parsed_df).select(
            "exported_at",
            *self.entity.columns,
            _line_digest_column(),
            F.to_date("exported_at").alias("export_day"),
        )
        if not self.table.exists():
            return accepted_df.distinct()
        days = [
            row.export_day
            for row in accepted_df.select("export_day").distinct().collect()
        ]
        return accepted_df.distinct().join(
            self.table.read(days), ["exported_at", "digest"], "anti"
        )

    def add(self, new_records_df: DataFrame, batch_id: int) -> None:
        self.table.append(new_records_df, batch_id)
        self.table.compact()

    def read(self) -> DataFrame:
        return self.table.read().select("exported_at", *self.entity.columns)


class IngestStream(StreamJob):
    """Ingests an entity's lines into a typed, deduplicated table and quarantines invalid lines."""

    input_schema = DELIVERY_LINES

    def __init__(self, spark: SparkSession, folder: str, entity: Entity = REVIEW):
        super().__init__(spark, folder, entity=entity.name)
        self.log = DeliveryLog(spark, self.path(entity.table), entity)
        self.quarantine = VersionedTable(spark, self.path("quarantine"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deliveries.parse_lines(stream_df, self.log.entity)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.add(self.log.unseen(batch_df), batch_id)
        self.quarantine.append(deliveries.rejected_lines(batch_df), batch_id)
        self.quarantine.compact()

    def result(self) -> DataFrame:
        return self.log.read()


class UserDetailsStream(StreamJob):
    """Seeds the user report from stored profiles, then upserts each user's latest record.

    That record is kept in the state store, so a late-arriving one cannot overwrite it. An incomplete
    record replaces the user's earlier rows with a tombstone that is filtered out on read.
    """

    input_schema = DELIVERY_LINES

    def __init__(
        self, spark: SparkSession, folder: str, profiles: DataFrame, as_of: date
    ):
        super().__init__(spark, folder, as_of=as_of.isoformat())
        self.profiles, self.as_of = profiles, as_of
        self.report = KeyedTable(spark, self.path("user_details"), "user_id")

    def prepare(self) -> None:
        if not self.report.exists():
            self.report.start_from(user_details(self.profiles, self.as_of))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_df = deliveries.latest_records(
            deliveries.parse_lines(stream_df, USER), USER
        )
        return latest_df.select(*USER.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        details_df = user_details(batch_df, self.as_of)
        self.report.upsert(
            batch_df.select("user_id").join(details_df, "user_id", "left"), batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read().dropna(subset="member_for")


class CheckinPeakStream(StreamJob):
    """Maintains each business's check-in count and peak times, seeded from stored histories.

    The histories are loaded in the first micro-batch. The state store holds each business's count
    per calendar value, and each delivery's digest for deduplication.
    """

    input_schema = DELIVERY_LINES

    def __init__(self, spark: SparkSession, folder: str, histories: DataFrame):
        super().__init__(spark, folder)
        self.histories = histories
        self.snapshot = VersionedTable(spark, self.path("starting_histories"))
        self.peaks = KeyedTable(spark, self.path("peaks"), "business_id")

    def prepare(self) -> None:
        if not self.snapshot.exists():
            self.snapshot.replace(
                ensure_parallelism(self.histories.select(*CHECKIN.columns))
            )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = deliveries.accepted(deliveries.parse_lines(stream_df, CHECKIN))
        accepted_df = accepted_df.select(
            "exported_at", _line_digest_column(), *CHECKIN.columns
        )
        deduped_df = accepted_df.dropDuplicates(["exported_at", "digest"]).select(
            *CHECKIN.columns
        )
        snapshot_path = self.snapshot.location(*self.snapshot.manifest()["folders"])
        history_df = read_landing_stream(self.spark, snapshot_path, CHECKIN.schema)
        events_df = checkin_events(deduped_df.union(history_df))
        return events_df.groupBy("business_id").agg(
            F.count("*").alias("checkins"), *peaks()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.peaks.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.peaks.read()


class SentimentStream(StreamJob):
    """Scores every delivered review that has text, using the classifier saved in ``model_dir``.

    The model version is pinned when the job first starts and does not change after retraining.
    """

    input_schema = DELIVERY_LINES

    def __init__(self, spark: SparkSession, folder: str, model_dir: str):
        super().__init__(spark, folder)
        pinned_version = self.earlier_settings().get("model_version")
        manifest = VersionedFolder(spark, model_dir).manifest(pinned_version)
        self.settings |= {
            "model_version": manifest["version"],
            "model_folders": manifest["folders"],
        }
        self.model = sentiment.load_model(spark, model_dir, manifest["version"])
        self.scores = VersionedTable(
            spark, self.path("scores"), partition_by="scored_on"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reviews_df = deliveries.accepted(deliveries.parse_lines(stream_df, REVIEW))
        texts_df = reviews_df.select(
            "line_id", "review_id", "business_id", "stars", "text"
        )
        return sentiment.score(self.model, texts_df).drop("text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_df.withColumn("scored_on", F.current_date()), batch_id)
        self.scores.compact()

    def result(self) -> DataFrame:
        return self.scores.read().drop("scored_on")


def _line_digest_column() -> Column:
    return F.unhex(F.sha2("line", 256)).alias("digest")
