"""Tests for the month-end job's outputs and its number of table reads and writes."""

from datetime import datetime
from unittest import mock

import pytest

from starsift.jobs import updates
from starsift.jobs.month_end import run_month_end
from starsift.jobs.reports import ReportInputs, write_reports
from starsift.plans import SNAPSHOT_DATE, upkeep_sql
from starsift.sources import deliveries
from starsift.sources.report_files import USER_DETAILS
from starsift.sources.schemas import BUSINESS, ENTITIES, USER
from starsift.sources.tables import Tables
from starsift.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    rows_of,
    measure_io_rows,
    run_sql,
    write_tables,
)

# Synthetic user profiles.
USERS = [(f"u{i}", 1, 3.0, "2020-01-01", "None") for i in range(1000)]


def make_report_inputs(tables):
    return ReportInputs(*map(tables.entity, ENTITIES), tables.stop_words)


def test_table_and_report_are_written_once(spark, tmp_path):
    line = 1, "user", "file", datetime(2024, 7, 1), '{"user_id": "u0"}'
    tables = Tables(
        spark, write_tables(tmp_path, user_profiles=USERS, delivery_lines=[line])
    )
    inputs = make_report_inputs(tables)
    june_dir = tmp_path / "june"
    july_dir = tmp_path / "july"
    write_reports(inputs, june_dir, SNAPSHOT_DATE)
    rows_read, rows_written = measure_io_rows(
        spark,
        lambda: run_month_end(
            inputs, tables.delivery_lines, june_dir, july_dir, SNAPSHOT_DATE
        ),
    )
    # Five scans: the keys, the full rows, the merged table, and each month's report.
    assert round(rows_read / len(USERS)) == 5
    assert round(rows_written / len(USERS)) == 2


def test_report_row_counts_are_computed_lazily(spark, tmp_path):
    inputs = make_report_inputs(
        Tables(spark, write_tables(tmp_path, user_profiles=USERS))
    )
    summaries = []

    def write_user_report():
        summaries.append(
            write_reports(inputs, tmp_path / "june", SNAPSHOT_DATE, only=[USER_DETAILS])
        )

    assert measure_io_rows(spark, write_user_report) == (len(USERS), len(USERS))
    assert rows_of(summaries[0]) == [("userDetails", "written", len(USERS))]


def test_upserts_edge_case_rows_and_quarantines_invalid_lines(
    spark, odd_dir, at_scale, tmp_path
):
    tables = Tables(spark, odd_dir)
    tables_dir = tmp_path / "july" / "tables"
    inputs = make_report_inputs(tables)
    lines = tables.delivery_lines
    write_reports(inputs, tmp_path / "june", SNAPSHOT_DATE)
    run_month_end(inputs, lines, tmp_path / "june", tmp_path / "july", SNAPSHOT_DATE)

    businesses = updates.RecordStore(spark, tables_dir, BUSINESS).read()
    assert_same_rows(businesses, run_sql(upkeep_sql.BUSINESS_UPSERT, odd_dir))
    reviews = updates.ReviewStore(spark, tables_dir).read()
    assert_same_rows(reviews, run_sql(upkeep_sql.REVIEW_UPSERT, odd_dir))
    for entity in ENTITIES:
        quarantined_df = VersionedTable(
            spark, tables_dir / f"{entity.table}_quarantine"
        ).read()
        rejected_df = deliveries.rejected_lines(deliveries.parse_lines(lines, entity))
        assert_same_rows(quarantined_df, rejected_df.toArrow())


@pytest.mark.parametrize("delivered", ["true", "false"])
def test_deferred_initial_load_matches_eager_load_after_failed_publish(
    spark, odd_dir, tmp_path, delivered
):
    tables = Tables(spark, odd_dir)
    lines = tables.delivery_lines.filter(delivered)
    eager, deferred = (
        updates.RecordStore(spark, tmp_path / name, USER) for name in "ab"
    )
    eager.start_from(tables.user_profiles)
    eager.merge(lines)

    deferred.start_from(tables.user_profiles, defer=True)
    with mock.patch.object(
        deferred.table, "publish", side_effect=OSError
    ), pytest.raises(OSError):
        deferred.merge(lines)
    for _ in range(2):
        deferred.start_from(tables.user_profiles, defer=True)
        deferred.merge(lines)
        assert_same_rows(deferred.read(), eager.read().toArrow())
        assert deferred.table.version == 1
