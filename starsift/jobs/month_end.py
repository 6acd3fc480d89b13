"""Month-end job: merge the deliveries, regenerate the reports and diff against the previous run."""

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.columns import sum_or_zero
from starsift.jobs import updates
from starsift.jobs.reports import ReportInputs, write_reports
from starsift.sources import deliveries, filesystem
from starsift.sources.csv_files import write_csv
from starsift.sources.literals import literal_frame
from starsift.sources.report_files import REPORTS, Report
from starsift.sources.schemas import CHECKIN, ENTITIES, REVIEW, Entity
from starsift.sources.scratch import short_lived_shuffles
from starsift.sources.versioned import VersionedTable

_CHANGE_METRICS = ("rows_before", "rows_after", "unchanged", "added", "removed")


def run_month_end(
    tables: ReportInputs,
    lines: DataFrame,
    previous_report_dir: str,
    output_dir: str,
    as_of: date,
    resume: bool = False,
) -> DataFrame:
    """Write ``tables``, ``reports`` and ``changes`` under ``output_dir``.

    Invalid lines are quarantined next to the merged tables, and the previous reports are not
    modified. After an interruption, rerun on the same lines with ``resume``. Returns each report's
    ``rows_before``, ``rows_after``, ``unchanged``, ``added`` and ``removed``.
    """
    spark = lines.sparkSession
    table_dir, report_dir, change_dir = (
        filesystem.join(output_dir, name) for name in ("tables", "reports", "changes")
    )
    previous_reports = {
        report: report.read(spark, previous_report_dir) for report in REPORTS
    }
    if not resume:
        filesystem.require_not_exists(spark, report_dir)

    def merge_entity(entity: Entity) -> DataFrame:
        return _merged(entity, getattr(tables, entity.table), lines, table_dir)

    def write_report_diff(report: Report) -> tuple:
        observation = Observation()
        diff_df = diff_records(previous_reports[report], report.read(spark, report_dir))
        diff_df = diff_df.observe(
            observation, *[sum_or_zero(name).alias(name) for name in _CHANGE_METRICS]
        )
        changed_df = diff_df.filter("added + removed > 0").drop(
            "rows_before", "rows_after"
        )
        with filesystem.draft_in(spark, change_dir) as staging_dir:
            write_csv(changed_df, staging_dir)
            filesystem.archive_existing(spark, report.path(change_dir), change_dir)
            filesystem.publish(spark, staging_dir, report.path(change_dir))
        metrics = observation.get
        return report.name, *(metrics[name] for name in _CHANGE_METRICS)

    quarantine = VersionedTable(
        spark, filesystem.join(table_dir, "unknown_entity_quarantine")
    )
    quarantine.replace(deliveries.unknown_entity_lines(lines))
    with short_lived_shuffles(spark):
        merged = ReportInputs(
            *map_concurrently(spark, merge_entity, ENTITIES), tables.stop_words
        )
    write_reports(merged, report_dir, as_of, resume=resume)
    schema = "report string, " + ", ".join(f"{name} long" for name in _CHANGE_METRICS)
    return literal_frame(
        spark, map_concurrently(spark, write_report_diff, REPORTS), schema
    )


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct record with its before, after, unchanged, added and removed counts.

    The comparison is null-safe and treats empty strings as null, as most CSV readers do.
    """
    normalized_columns = [
        F.nullif(F.col(name), F.lit("")).alias(name) if dtype == "string" else name
        for name, dtype in before.dtypes
    ]
    is_new = F.col("is_new")
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    unchanged = F.least(F.count_if(~is_new), F.count_if(is_new))
    grouped = combined.select(*normalized_columns, is_new).groupBy(*before.columns)
    return grouped.agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count_if(is_new).alias("rows_after"),
        unchanged.alias("unchanged"),
        (F.count_if(is_new) - unchanged).alias("added"),
        (F.count_if(~is_new) - unchanged).alias("removed"),
    )


def _merged(
    entity: Entity, base_df: DataFrame, lines: DataFrame, table_dir: str
) -> DataFrame:
    spark = lines.sparkSession
    if entity is CHECKIN:
        path = filesystem.join(table_dir, entity.table)
        histories = updates.merge_checkin_deliveries(
            base_df, lines, path, f"{path}_quarantine"
        )
        return histories.select(*entity.columns)
    if entity is REVIEW:
        store = updates.ReviewStore(spark, table_dir)
    else:
        store = updates.RecordStore(spark, table_dir, entity)
    store.start_from(base_df, defer=True)
    store.merge(lines)
    return store.read().select(*entity.columns)
