"""Shared base for streaming jobs: a file source, checkpointing and idempotent micro-batches.

Spark logs a batch's input before running it and replays the batch after an interruption. Each
table records its last committed batch ID and skips replays, giving exactly-once semantics. There
are no watermarks: late rows are never dropped, and state grows with keys, not with rows. Per-key
state lives in Spark's state store, so a batch's cost depends only on the keys it contains.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources import filesystem
from starsift.sources.versioned import VersionedFolder


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files from a landing directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(landing_dir))


class StreamJob(ABC):
    """Incrementally maintains a result from a stream, with tables and checkpoint in ``folder``.

    A job created on the folder of a stopped job resumes from its checkpoint. It must use the same
    ``settings``, since the stored data was computed with them.
    """

    input_schema: StructType

    def __init__(self, spark: SparkSession, folder: str, **settings):
        self.spark = spark
        self.folder = str(folder)
        self.settings = {"job": type(self).__name__, **settings}
        self._record = VersionedFolder(spark, self.path("settings"))

    def prepare(self) -> None:
        """Write any initial data that the job needs before its first micro-batch."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows make up each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, as batches may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` like ``1 minute``, else ``availableNow``."""
        self._pin_settings()
        self.prepare()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def earlier_settings(self) -> dict:
        """Return the settings saved by the first run, or an empty dict if there was none."""
        return self._record.manifest()["settings"] if self._record.exists() else {}

    def _pin_settings(self) -> None:
        if not self._record.exists():
            self._record.publish(1, [], settings=self.settings)
        saved_settings = self.earlier_settings()
        if saved_settings != self.settings:
            raise ValueError(
                f"{self.folder} was started with {saved_settings}, not {self.settings}"
            )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark commits state only for a fully consumed batch, so read it even if tables skip it.
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
