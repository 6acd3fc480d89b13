"""Incremental table update jobs. Each is idempotent and safe to rerun after an interruption."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics.checkins import merge_histories
from starsift.analytics.trending import trending_history
from starsift.concurrency import run_concurrently
from starsift.functions.columns import sum_or_zero
from starsift.functions.times import month_label, parse_time
from starsift.operators.joins import filter_by_keys
from starsift.sources import deliveries, filesystem
from starsift.sources.schemas import BUSINESS, CHECKIN, REVIEW, Entity
from starsift.sources.scratch import materialize, release
from starsift.sources.versioned import VersionedTable


class RecordStore:
    """An entity's table, upserted from delivered lines, with a quarantine for rejected lines.

    Besides the entity's columns, each row records its source delivery, the ``action`` that
    produced it (``kept`` from the dump, ``updated`` or ``inserted``) and the table version that it
    was ``merged_in``. This lineage is used to skip stale or duplicate lines.
    """

    partition_by: str | None = None

    def __init__(self, spark: SparkSession, base_dir: str, entity: Entity):
        self.entity = entity
        path = filesystem.join(base_dir, entity.table)
        self.table = VersionedTable(spark, path, self.partition_by)
        self.quarantine = VersionedTable(spark, f"{path}_quarantine")
        self._deferred: DataFrame | None = None

    def start_from(self, dump: DataFrame, defer: bool = False) -> None:
        """Initialize the table from the dump, unless it already exists.

        With ``defer``, the next :meth:`merge` writes the dump and its changes in a single write.
        """
        if not self.table.exists():
            initial_df = self._as_stored(
                deliveries.with_null_delivery_columns(dump).withColumn(
                    "action", F.lit("kept")
                )
            )
            if defer:
                self._deferred = initial_df
            else:
                self.table.replace(initial_df)

    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest record for each key, replacing all existing rows with that key."""
        parsed = _parse_and_materialize(lines, self.entity)
        run_concurrently(
            lines.sparkSession,
            lambda: self._take_in(
                materialize(deliveries.latest_records(parsed, self.entity))
            ),
            lambda: self._set_aside(deliveries.rejected_lines(parsed)),
        )
        release(parsed)

    def read(self) -> DataFrame:
        """Read the table, including each row's ``action`` and source ``line_id``."""
        partition_columns = [self.partition_by] if self.partition_by else []
        return self.table.read().select(
            *self.entity.columns, *partition_columns, "action", "line_id"
        )

    def _take_in(self, latest: DataFrame) -> None:
        is_initial_load = self._deferred is not None and not self.table.exists()
        existing = self._deferred if is_initial_load else self.table.read()
        lineage = existing.drop(*self.entity.columns[1:])
        matched = materialize(
            filter_by_keys(lineage, latest, self.entity.key).distinct()
        )
        action = F.when(F.col("replaces"), "updated").otherwise("inserted")
        upserts = deliveries.newer_records(latest, matched, self.entity).withColumn(
            "action", action
        )
        changes = materialize(self._as_stored(upserts))
        if is_initial_load:
            self.table.replace(self._merged(existing, changes))
        elif not changes.isEmpty():
            self._apply(changes, existing, matched)
        release(latest, matched, changes)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        merged_in = F.lit(self.table.version + 1).alias("merged_in")
        return df.select(
            *self.entity.columns, *deliveries.DELIVERY_COLUMNS, "action", merged_in
        )

    def _apply(
        self, changes: DataFrame, existing: DataFrame, matched: DataFrame
    ) -> None:
        """Write the next version. ``matched`` locates the existing rows for the delivered keys."""
        self.table.replace(self._merged(existing, changes))

    def _merged(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return filter_by_keys(
            existing, changes, self.entity.key, keep=False
        ).unionByName(changes)

    def _set_aside(self, rejected: DataFrame) -> None:
        if self.quarantine.exists():
            rejected = rejected.join(self.quarantine.read(), "line_id", "anti")
        self.quarantine.append(rejected)
        self.quarantine.compact()


class ReviewStore(RecordStore):
    """The review table, partitioned by month. A merge rewrites only the affected partitions."""

    partition_by = "review_month"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir, REVIEW)

    def merge(self, lines: DataFrame) -> None:
        super().merge(lines)
        self.table.retire_replaced()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        month = F.coalesce(month_label(parse_time(F.col("date"))), F.lit("unknown"))
        return super()._as_stored(df).withColumn("review_month", month)

    def _apply(
        self, changes: DataFrame, existing: DataFrame, matched: DataFrame
    ) -> None:
        old_months = matched.join(changes, "review_id", "semi").select("review_month")
        affected_months = old_months.union(changes.select("review_month")).distinct()
        months = [row.review_month for row in affected_months.collect()]
        affected_rows = existing.filter(F.col("review_month").isin(months))
        self.table.replace_partitions(self._merged(affected_rows, changes), months)


class CityTotals:
    """Business and review counts per city, maintained from the business ``RecordStore``.

    The totals track the last processed table version, so a refresh applies each change once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.businesses = RecordStore(spark, base_dir, BUSINESS)
        self.totals = VersionedTable(spark, filesystem.join(base_dir, "city_totals"))

    def refresh(self) -> DataFrame:
        """Update the totals from the changed businesses; returns ``(city, count, reviews)``."""
        table = self.businesses.table
        version = self.businesses.table.version
        if not self.totals.exists():
            self.totals.replace(
                _sum_city_deltas(_to_city_deltas(table.read(version=version), 1)),
                version,
            )
        processed_version = self.totals.manifest()["batch"]
        if processed_version < version:
            new_rows = table.read(version=version).filter(
                F.col("merged_in") > processed_version
            )
            old_rows = filter_by_keys(
                table.read(version=processed_version), new_rows, "business_id"
            )
            deltas = _to_city_deltas(new_rows, 1).union(_to_city_deltas(old_rows, -1))
            self.totals.replace(
                _sum_city_deltas(self.totals.read().union(deltas)), version
            )
        return self.totals.read()


def compare_city_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two versions of the totals on city, filling missing counts with 0."""
    before = before.toDF("earlier_city", "count_before", "reviews_before")
    after = after.toDF("later_city", "count_after", "reviews_after")
    joined = before.join(
        after, F.col("earlier_city").eqNullSafe(F.col("later_city")), "full"
    )
    city = F.coalesce("earlier_city", "later_city").alias("city")
    metric_columns = ["count_before", "count_after", "reviews_before", "reviews_after"]
    return joined.select(city, *metric_columns).fillna(0)


def merge_checkin_deliveries(
    histories: DataFrame,
    lines: DataFrame,
    table_dir: str,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Merge delivered check-ins into the histories and write one cleaned list per business.

    Returns the lists with their number of ``entries`` and how many of them were ``added``.
    Rejected lines are written to ``quarantine_dir``, if given.
    """
    spark = histories.sparkSession
    if quarantine_dir is None:
        parsed = deliveries.parse_lines(lines, CHECKIN)
    else:
        parsed = _parse_and_materialize(lines, CHECKIN)
        VersionedTable(spark, quarantine_dir).replace(deliveries.rejected_lines(parsed))
    merged = materialize(merge_histories(histories, deliveries.accepted(parsed)))
    release(parsed)
    VersionedTable(spark, table_dir).replace(merged.select(*CHECKIN.columns))
    return merged


def backfill_trending(
    checkins: DataFrame, reviews: DataFrame, month_ends: Sequence[date], table_dir: str
) -> DataFrame:
    """Overwrite the trending partition for each month end, leaving other partitions unchanged."""
    table = VersionedTable(reviews.sparkSession, table_dir, partition_by="as_of")
    table.replace_partitions(
        trending_history(checkins, reviews, month_ends), month_ends
    )
    table.retire_replaced()
    return table.read(month_ends)


def _parse_and_materialize(lines: DataFrame, entity: Entity) -> DataFrame:
    """Parse lines once for the merge and the quarantine. Only rejected lines keep the raw text."""
    rejected_line = F.when(F.col("status") != deliveries.ACCEPTED, F.col("line"))
    return materialize(
        deliveries.parse_lines(lines, entity).withColumn("line", rejected_line)
    )


def _to_city_deltas(businesses: DataFrame, sign: int) -> DataFrame:
    reviews = (sign * F.col("review_count")).alias("reviews")
    return businesses.select("city", F.lit(sign).alias("count"), reviews)


def _sum_city_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("city").agg(
        F.sum("count").alias("count"), sum_or_zero("reviews").alias("reviews")
    )
    return totals.filter(F.col("count") > 0)
