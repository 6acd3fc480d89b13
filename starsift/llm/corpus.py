"""Corpus tables and shared helpers for materializing and filtering their rows."""

import contextlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.joins import filter_by_keys
from starsift.sources import filesystem
from starsift.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}

_MATERIALIZE_CONF = {
    # Otherwise Spark keeps shuffle files until the next garbage collection, and the shuffles of
    # consecutive steps, each about as large as the corpus, accumulate on the executors' disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small, since the JVM and Python hold several off-heap copies of each text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class Corpus:
    """A folder that holds each table as ``<table>.parquet``, a file or a folder of files."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(filesystem.join(self.folder, f"{table}.parquet"))
        schema = StructType.fromDDL(SCHEMAS[table])
        return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key(text_hash: Column | None = None) -> Column:
    """Build a non-null ``row_key`` from ``doc_id`` and a hash of the text.

    Used as a join key to match results to their source rows, even when ids are null or duplicated.
    """
    text_hash = F.xxhash64(text_or_empty()) if text_hash is None else text_hash
    return F.concat_ws(":", "doc_id", F.hex(text_hash)).alias("row_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, row)``, nesting the input columns in a struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``row_key`` is in ``keys_to_drop``, keeping all columns."""
    keys = store(keys_to_drop.select("row_key").distinct())
    return filter_by_keys(to_keyed_rows(docs), keys, "row_key", keep=False).select(
        "row.*"
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one :func:`to_keyed_rows` row for each ``row_key`` in ``keys``.

    ``keys`` must be materialized and distinct.
    """
    return filter_by_keys(to_keyed_rows(docs), keys, "row_key").dropDuplicates(
        ["row_key"]
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, with small Arrow batches and shuffle file cleanup."""
    conf = df.sparkSession.conf
    with contextlib.ExitStack() as stack:
        for key, value in _MATERIALIZE_CONF.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return materialize(df)


def store_with_row_id(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id as ``id_column`` and materialize the result with :func:`store`."""
    return store(df.withColumn(id_column, F.monotonically_increasing_id()))
