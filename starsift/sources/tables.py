"""Readers for the input tables. Explicit schemas avoid a schema inference pass."""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import filesystem, schemas
from starsift.sources.literals import literal_frame
from starsift.sources.schemas import Entity


@dataclass(frozen=True)
class Tables:
    """Reads each input table from ``<folder>/<table>.parquet``, which may be a file or a folder."""

    spark: SparkSession
    folder: str

    @property
    def businesses(self) -> DataFrame:
        return self.entity(schemas.BUSINESS)

    @property
    def checkins(self) -> DataFrame:
        return self.entity(schemas.CHECKIN)

    @property
    def reviews(self) -> DataFrame:
        return self.entity(schemas.REVIEW)

    @property
    def user_profiles(self) -> DataFrame:
        return self.entity(schemas.USER)

    @property
    def delivery_lines(self) -> DataFrame:
        return self._read("delivery_lines", schemas.DELIVERY_LINES)

    @property
    def stop_words(self) -> DataFrame:
        return self._read("stop_words", schemas.STOP_WORDS)

    def entity(self, entity: Entity) -> DataFrame:
        return self._read(entity.table, entity.schema)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = filesystem.join(self.folder, f"{table}.parquet")
        return self.spark.read.schema(schema).parquet(path)


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read stop words from a text file, one per line, defaulting to Spark's English list."""
    if path is not None:
        return spark.read.text(str(path)).toDF("word")
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return literal_frame(spark, [(word,) for word in default_stop_words], "word string")
