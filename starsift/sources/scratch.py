"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``.

An intermediate result that is used more than once is written there as a table. Unlike a cache, it
outlives any executor, and it gives the optimizer the true size of the result.
"""

import contextlib
import functools
import re
import tempfile
import uuid
import weakref
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import filesystem

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for output with no explicit destination."""
    return filesystem.join(
        get_checkpoint_folder(spark), "starsift", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table that lasts until it is released or the run ends."""
    spark = df.sparkSession
    path = filesystem.join(_intermediates_folder(spark), uuid.uuid4().hex)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the tables backing results of :func:`materialize`. Other DataFrames are ignored."""
    for df in frames:
        if path := _materialized_paths.pop(df, None):
            filesystem.remove_owned_temp_path(df.sparkSession, path)


@contextlib.contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@functools.lru_cache(maxsize=8)
def _intermediates_folder(spark: SparkSession) -> str:
    return filesystem.create_temp_folder(
        spark, filesystem.join(get_checkpoint_folder(spark), "starsift")
    )
