"""Skew-aware equi-joins for data in which one key holds a large share of the rows.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle, and never
on the nullable side of an outer join. Joins against an aggregate, the common case here, therefore
go through these functions. They return the same results as a plain join.
"""

import contextlib
import weakref
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import once
from starsift.functions.columns import sum_or_zero
from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize
from starsift.sources.sizing import (
    broadcast_threshold,
    cluster_by,
    is_small,
    can_broadcast,
)

# Session config: a key with more rows than this is split across several tasks.
HOT_KEY_SETTING = "spark.starsift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_PROBES_PER_SHARD = 100

_MAX_BROADCAST_KEY_BYTES = 128 * 1024 * 1024
_BYTES_PER_HASH_ENTRY = 48

_SALTS = ("_left_salt", "_right_salt")
_HELPER_COLUMNS = (*_SALTS, "_left_copied", "_right_copied")

HotKeys = Mapping[object, int]

_hot_key_cache: weakref.WeakKeyDictionary[DataFrame, dict] = weakref.WeakKeyDictionary()


def rows_per_shard(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(frame: DataFrame, key: str) -> HotKeys:
    """Estimate which keys are too frequent for one task, and how many shards each needs.

    Samples only the key column, caches the result per DataFrame, and skips small inputs. The
    estimate affects only partitioning, never the join result.
    """
    if is_small(frame):
        return {}
    shard_rows = rows_per_shard(frame.sparkSession)
    fraction = min(1.0, _PROBES_PER_SHARD / shard_rows)
    sample = frame.select(key).sample(fraction, seed=0)
    estimate = once(
        lambda: hot_keys_from_counts(sample.groupBy(key).agg(F.count("*") / fraction))
    )
    return _hot_key_cache.setdefault(frame, {}).setdefault(
        (key, shard_rows), estimate
    )()


def hot_keys_from_counts(counts: DataFrame) -> HotKeys:
    """Compute :func:`hot_keys` from a DataFrame of keys and their row counts."""
    shards = counts.toDF("key", "rows").select(
        "key",
        F.ceil(F.col("rows") / rows_per_shard(counts.sparkSession)).alias("shards"),
    )
    return dict(
        shards.filter(F.col("shards") > 1).orderBy(F.desc("shards")).take(_MAX_HOT_KEYS)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key (inner, left, semi or anti).

    Broadcasts the table if it is small enough; otherwise salts the hot keys of ``rows``. If
    ``rows`` is expensive, pass a cheaper DataFrame with the same key distribution as ``probe``.
    """
    if can_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    left_hot = hot_keys(rows if probe is None else probe, key)
    return salted_join(rows, table, key, how, left_hot=left_hot)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Semi-join ``rows`` to distinct ``keys`` on a string ``key``, or anti-join if not ``keep``.

    Intended for matching a small change set against a large table. ``keys`` should be materialized
    or cached: its size is measured, since broadcasting just the keys avoids shuffling ``rows``.
    """
    keys = keys.select(key)
    how = "semi" if keep else "anti"
    if not is_small(rows) and not can_broadcast(keys) and keys_fit_broadcast(keys, key):
        return rows.join(F.broadcast(keys), key, how)
    return lookup(rows, keys, key, how)


def subtract_rows(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the ``rows`` that are not in ``other``, a much larger DataFrame with their columns.

    From ``other``, only row hashes are shuffled, followed by the rows whose hash occurs on both
    sides. Those are compared on all columns, so hash collisions do not affect the result.
    """
    other = other.select(*rows.columns)
    if not is_small(other):
        digest = F.xxhash64(*rows.columns).alias("_digest")
        row_hashes, other_hashes = (
            df.select(digest).distinct() for df in (rows, other)
        )
        common_hashes = materialize(row_hashes.join(other_hashes, "_digest", "semi"))
        other = filter_by_keys(
            other.select("*", digest), common_hashes, "_digest"
        ).drop("_digest")
    return rows.join(other.distinct(), rows.columns, "anti")


def keys_fit_broadcast(table: DataFrame, key: str) -> bool:
    """Check whether a table consisting mostly of its string ``key`` fits in a broadcast."""
    if broadcast_threshold(table) < 0:
        return False
    (size_bytes,) = table.agg(
        sum_or_zero(F.octet_length(key) + _BYTES_PER_HASH_ENTRY)
    ).first()
    return size_bytes <= _MAX_BROADCAST_KEY_BYTES


@contextlib.contextmanager
def repeated_lookup(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that inner-joins ``rows`` to a table with one row per key.

    ``rows`` is salted, repartitioned, sorted and cached once, so each join shuffles only the table.
    """
    if is_small(rows):
        yield lambda table: rows.join(table, key)
        return
    hot = hot_keys(rows, key)
    shards = _shard_counts(rows, key, hot, {})
    keys = [key, *_SALTS] if hot else [key]

    def salt(frame: DataFrame, side: str, other_side: str) -> DataFrame:
        return _add_salt(frame, key, shards, side, other_side) if hot else frame

    cached = (
        salt(rows, "left", "right")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield lambda table: cached.join(salt(table, "right", "left"), keys).drop(
            *_HELPER_COLUMNS
        )
    finally:
        cached.unpersist()


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Join on ``key``, salting each side's hot keys and replicating the other side's matching rows.

    ``how`` is inner, left or full; also semi or anti if only the left side has hot keys.
    """
    left_hot = left_hot or {}
    right_hot = right_hot or {}
    if how not in ("inner", "left", "full") and (
        right_hot or how not in ("semi", "anti")
    ):
        raise ValueError(f"cannot salt this {how} join")
    if how in ("left", "full"):
        right_hot = _filter_present_hot_keys(right_hot, right, key)
    if how == "full":
        left_hot = _filter_present_hot_keys(left_hot, left, key)
    if not left_hot and not right_hot:
        return left.join(right, key, how)

    shards = _shard_counts(left, key, left_hot, right_hot)
    joined = _add_salt(left, key, shards, "left", "right").join(
        _add_salt(right, key, shards, "right", "left"), [key, *_SALTS], how
    )
    if how in ("left", "full"):
        # A replicated row has a match in at least one shard, so drop its unmatched replicas.
        is_matched = (
            F.col("_left_copied").isNotNull() & F.col("_right_copied").isNotNull()
        )
        joined = joined.filter(
            is_matched | ~F.coalesce("_left_copied", "_right_copied")
        )
    return joined.drop(*_HELPER_COLUMNS)


def salted_repartition(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before an aggregation, spreading hot keys across several tasks."""
    hot = hot_keys(rows, key)
    if not hot:
        return cluster_by(rows, key)
    salted = _add_salt(rows, key, _shard_counts(rows, key, hot, {}), "left", "right")
    return salted.repartition(key, *_SALTS).drop(*_HELPER_COLUMNS)


def _filter_present_hot_keys(hot: HotKeys, frame: DataFrame, key: str) -> HotKeys:
    """Return the hot keys present in ``frame``. Null is never replicated, so it needs no check."""
    candidates = [value for value in hot if value is not None]
    if not candidates:
        return hot
    matches = frame.select(key).filter(F.col(key).isin(candidates)).distinct().collect()
    present_keys = {None, *(row[key] for row in matches)}
    return {value: shards for value, shards in hot.items() if value in present_keys}


def _shard_counts(
    left: DataFrame, key: str, left_hot: HotKeys, right_hot: HotKeys
) -> DataFrame:
    return literal_frame(
        left.sparkSession,
        [(k, left_hot.get(k, 1), right_hot.get(k, 1)) for k in {*left_hot, *right_hot}],
        f"_hot {left.schema[key].dataType.simpleString()}, _left_shards int, _right_shards int",
    )


def _add_salt(
    frame: DataFrame, key: str, shards: DataFrame, side: str, other: str
) -> DataFrame:
    """Assign each row to one shard of its side and replicate it to every shard of the other side.

    The salt comes from the input partition ID: it spreads even identical rows and, unlike a random
    number, stays the same when a task is retried.
    """
    num_shards = F.coalesce(f"_{side}_shards", F.lit(1))
    num_replicas = F.coalesce(
        F.when(F.col(key).isNotNull(), F.col(f"_{other}_shards")), F.lit(1)
    )
    return frame.join(
        F.broadcast(shards), F.col(key).eqNullSafe(F.col("_hot")), "left"
    ).select(
        *frame.columns,
        (num_replicas > 1).alias(f"_{side}_copied"),
        F.pmod(F.spark_partition_id(), num_shards).alias(f"_{side}_salt"),
        F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(f"_{other}_salt"),
    )
