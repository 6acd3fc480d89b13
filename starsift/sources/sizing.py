"""Size checks for choosing between query plans, based only on file statistics."""

import math
import sys

from pyspark.sql import DataFrame, Row

# Session setting: inputs of at most this many bytes may be broadcast and are not checked for skew.
SMALL_INPUT_SETTING = "spark.starsift.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Spark gives a scan task at least this much input, so smaller files leave cores idle.
_SCAN_BYTES_PER_TASK = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_SMALL_INPUT_TASKS = 32
_MAX_TASKS = 200_000


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of ``df``. An unknown size counts as huge."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough to fit in a single task."""
    return input_bytes(df) <= _small_input_bytes(df)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is within both the small-input and broadcast thresholds.

    Spark's own estimate is far too high after a join and is only corrected by running a shuffle.
    """
    return input_bytes(df) <= min(broadcast_threshold(df), _small_input_bytes(df))


def broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan would leave cores idle."""
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    scan_partitions = 1 + size_bytes // _SCAN_BYTES_PER_TASK
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition or rebalance by ``column``, for example before a partitioned write.

    Spark splits a skewed key across tasks, unless a later step requires its rows to be colocated.
    """
    if is_small(df):
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(min(cores, _MAX_SMALL_INPUT_TASKS), column)
    return df.hint("rebalance", column)


def repartition_for_expansion(df: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column``, targeting half the small-input threshold per task.

    Use this for data that expands downstream. Spark sizes tasks by shuffle bytes, so it would
    otherwise give each task far more than it can hold after the expansion.
    """
    size_bytes = input_bytes(df)
    bytes_per_task = _small_input_bytes(df) // 2
    if bytes_per_task <= 0 or size_bytes >= sys.maxsize:
        return df.repartition(shuffle_partitions(df), column)
    cores = min(df.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_INPUT_TASKS)
    return df.repartition(
        min(max(cores, math.ceil(size_bytes / bytes_per_task)), _MAX_TASKS), column
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result expected to be small, raising instead of truncating above ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def _small_input_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
