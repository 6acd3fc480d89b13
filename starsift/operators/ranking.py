"""Ranks and running totals that never sort a whole table, or a whole group, in one task."""

import collections
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.literals import literal_frame
from starsift.sources.scratch import materialize


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank``. Each task emits only its top k."""
    # The unpartitioned window covers only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank`` after the grouping columns.

    Spark applies the limit before the shuffle as well, so even the largest group sends at most
    ``k`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in group_cols]
    top_rows = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_rows.select(*group_cols, F.col("rank").cast("long"), *other_cols)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums along ``order_by``, globally or within a few large non-null groups.

    Each entry of ``measures`` adds the column ``name``, its sum up to and including the row, and
    ``name_total``, its sum over the row's group. The rows are range-partitioned and summed in
    parallel, and each partition is then offset by the total of the preceding partitions.
    """
    # Range boundaries are resampled on every execution, so materialize to keep partitions stable.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    keys = [*group_cols, "_slice"]

    # These sums have one row per shuffle partition and group, regardless of table size.
    sums = partitioned.groupBy(*keys).agg(
        *[F.sum(col).alias(name) for name, col in measures.items()]
    )
    offsets = _slice_offsets(sums, group_cols, list(measures))

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(col).over(window) for name, col in measures.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), keys)
        .withColumns(running_sums)
        .drop("_slice")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank`` column, computed globally or within a few large groups."""
    return running_totals(df, order_by, {"rank": F.lit(1)}, group_cols).drop(
        "rank_total"
    )


def _slice_offsets(
    sums: DataFrame, group_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Convert per-partition sums to exclusive prefix sums, and append each group's totals."""
    totals = collections.defaultdict(lambda: [0] * len(names))
    offsets = []
    for row in sorted(sums.collect()):
        group = row[: len(group_cols)]
        offsets.append((group, row["_slice"], totals[group]))
        totals[group] = [
            acc + row[name] for acc, name in zip(totals[group], names, strict=True)
        ]
    schema = sums.withColumns({f"{name}_total": F.col(name) for name in names}).schema
    rows = [
        (*group, partition, *offset, *totals[group])
        for group, partition, offset in offsets
    ]
    return literal_frame(sums.sparkSession, rows, schema.toDDL())
