"""Test the on-disk output of load and update jobs, including reruns and mid-run failures."""

import json
from datetime import date, datetime
from unittest import mock

import pytest

from starsift.analytics.checkins import merge_histories
from starsift.jobs import updates
from starsift.plans import upkeep
from starsift.sources.schemas import BUSINESS, CHECKIN, DELIVERY_LINES, ENTITIES, REVIEW
from starsift.sources.tables import Tables
from starsift.sources.versioned import VersionedTable
from tests import odd_tables
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def deliver(frame):
    """Provide a factory that builds delivery lines from ``(line_id, day of July, record)``."""

    def create_lines_df(entity, *deliveries):
        rows = [
            (line_id, entity.name, "file", datetime(2024, 7, day), json.dumps(record))
            for line_id, day, record in deliveries
        ]
        return frame(rows, DELIVERY_LINES.toDDL())

    return create_lines_df


def get_folders_by_partition(table):
    return {folder.rpartition("=")[2]: folder for folder in table.manifest()["folders"]}


def test_every_line_is_loaded_or_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    upkeep.json_source(spark, odd_dir, str(tmp_path))
    tables = Tables(spark, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_id", "line"
    )
    lines_by_id = {row[0]: row[-1] for row in odd_tables.DELIVERY_LINES}
    assert dict(rows_of(quarantined_df)).items() <= lines_by_id.items()
    assert quarantined_df.count() + sum(
        tables.entity(e).count() for e in ENTITIES
    ) == len(lines_by_id)
    assert ("new", "Nouveau café", "Évry", None, None, None) in rows_of(
        tables.businesses
    )


def test_invalid_rows_are_written_with_failed_checks(spark, odd_dir, tmp_path):
    upkeep.input_validation(spark, odd_dir, str(tmp_path))
    invalid_rows = spark.read.parquet(str(tmp_path / "businesses")).collect()
    checks = {
        (row.name, row.city): (row.copies, set(row.failed_checks))
        for row in invalid_rows
    }
    assert checks["Hub", "Aston"] == (4, {"repeated_key", "repeated_row"})
    assert checks["Hub", "Brill"] == (1, {"repeated_key"})
    assert checks["Nameless", "Aston"] == (3, {"null_key", "any_null", "repeated_row"})
    assert checks["null", "NA"] == (1, {"any_null", "stars_range"})
    assert ("Blank", "Brill") not in checks


def test_checkin_event_table_is_overwritten_on_rerun(spark, odd_dir, tmp_path):
    first_run_rows = rows_of(upkeep.checkin_event_table(spark, odd_dir, str(tmp_path)))
    assert_same_rows(
        upkeep.checkin_event_table(spark, odd_dir, str(tmp_path)), first_run_rows
    )
    assert spark.read.parquet(str(tmp_path / "events")).count() == len(first_run_rows)
    folders_by_year = get_folders_by_partition(
        VersionedTable(spark, tmp_path / "events")
    )
    assert folders_by_year.keys() == {
        str(event_time.year) for _, event_time in first_run_rows
    }
    quarantined_rows = rows_of(VersionedTable(spark, tmp_path / "quarantine").read())
    assert {("b3", None, "null_date"), ("b6", "n/a", "invalid_time")} <= set(
        quarantined_rows
    )
    assert [
        reason for business_id, _, reason in quarantined_rows if business_id is None
    ] == ["null_business_id"] * 3
    assert not {"b2", "b4", "b5"} & {
        business_id for business_id, _, _ in quarantined_rows
    }


def test_checkin_history_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = upkeep.checkin_history_merge(spark, odd_dir, str(tmp_path))
    table = VersionedTable(spark, tmp_path)
    assert table.read().schema == CHECKIN.schema
    lines_df = Tables(spark, odd_dir).delivery_lines
    rerun_df = updates.merge_checkin_deliveries(table.read(), lines_df, str(tmp_path))
    assert_same_rows(rerun_df, [(*row[:3], 0) for row in rows_of(first_run_df)])
    assert_same_rows(table.read(), first_run_df.select("business_id", "date"))


def test_merge_histories_returns_one_row_and_enforces_max_entries(frame):
    existing_df = frame([("busy", "2024-02-01,2023-05-01")], CHECKIN)
    incoming_df = frame([("busy", "2024-01-01")], CHECKIN)
    timestamps = "2023-05-01 00:00:00, 2024-01-01 00:00:00, 2024-02-01 00:00:00"
    assert rows_of(merge_histories(existing_df, incoming_df, max_entries=3)) == [
        ("busy", timestamps, 3, 1)
    ]
    with pytest.raises(Exception, match="busy has too many check-ins"):
        merge_histories(existing_df, incoming_df, max_entries=2).collect()


def test_merge_ignores_stale_and_duplicate_lines(spark, frame, deliver, tmp_path):
    store = updates.RecordStore(spark, str(tmp_path), BUSINESS)
    store.start_from(frame([("b1", "Old", "Aston", 3.0, 1, 1)] * 2, BUSINESS))
    latest_df = deliver(
        BUSINESS, (1, 9, {"business_id": "b1", "name": "New"}), (2, 9, {"name": 5})
    )
    stale_df = deliver(BUSINESS, (3, 2, {"business_id": "b1", "name": "Stale"}))
    for lines_df in (latest_df, stale_df, latest_df):
        store.merge(lines_df)
        assert rows_of(store.read()) == [
            ("b1", "New", None, None, None, None, "updated", 1)
        ]
        assert rows_of(store.quarantine.read().select("line_id", "status")) == [
            (2, "wrong_type")
        ]
        assert store.table.version == 2


def test_review_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, frame, deliver, tmp_path
):
    dates = {"moved": "2020-01-05", "idle": "2020-02-05", "neighbour": "2020-03-05"}
    store = updates.ReviewStore(spark, str(tmp_path))
    store.start_from(
        frame([(r, "u", "b", 4.0, day, "") for r, day in dates.items()], REVIEW)
    )
    old_rows = rows_of(store.read())
    old_folders = get_folders_by_partition(store.table)
    lines_df = deliver(REVIEW, (1, 1, {"review_id": "moved", "date": "2020-03-09"}))

    with mock.patch.object(store.table, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.merge(lines_df)
    assert_same_rows(store.read(), old_rows)

    store.merge(lines_df)
    assert_same_rows(
        store.read().select("review_id", "review_month", "action"),
        [
            ("moved", "2020-03", "updated"),
            ("idle", "2020-02", "kept"),
            ("neighbour", "2020-03", "kept"),
        ],
    )
    assert spark.read.parquet(store.table.path).count() == 3
    new_folders = get_folders_by_partition(store.table)
    assert new_folders.keys() == {"2020-02", "2020-03"}
    assert (
        new_folders["2020-02"] == old_folders["2020-02"]
        and new_folders["2020-03"] != old_folders["2020-03"]
    )


def test_city_totals_refresh_applies_each_change_exactly_once(
    spark, frame, deliver, tmp_path
):
    totals = updates.CityTotals(spark, str(tmp_path))
    rows = [("b1", "", "Aston", 3.0, 5, 1)] * 2 + [("b2", "", None, 3.0, None, 1)]
    totals.businesses.start_from(frame(rows, BUSINESS))
    assert_same_rows(totals.refresh(), [("Aston", 2, 10), (None, 1, 0)])

    for day, city in ((1, "Brill"), (2, "Corby"), (2, "Corby")):
        record = {"business_id": "b1", "city": city, "review_count": 7}
        totals.businesses.merge(deliver(BUSINESS, (day, day, record)))
    for _ in range(2):
        assert_same_rows(totals.refresh(), [("Corby", 1, 7), (None, 1, 0)])


def test_backfill_overwrites_only_requested_month_end_partition(spark, frame, tmp_path):
    checkins_df = frame([], CHECKIN)
    reviews_df = frame([("r", "u", "b", 5.0, "2024-04-30", "")] * 51, REVIEW)
    may, june = date(2024, 5, 31), date(2024, 6, 30)
    table = VersionedTable(spark, tmp_path)

    updates.backfill_trending(checkins_df, reviews_df, [may, june], str(tmp_path))
    initial_folders = get_folders_by_partition(table)
    updates.backfill_trending(
        checkins_df, reviews_df.union(reviews_df), [june], str(tmp_path)
    )
    assert_same_rows(table.read(), [(may, "b", 51, None, 1), (june, "b", 102, None, 1)])
    assert (
        len(list(tmp_path.glob("data/*/as_of=*")))
        == spark.read.parquet(table.path).count()
        == 2
    )
    updates.backfill_trending(checkins_df, reviews_df.limit(50), [june], str(tmp_path))
    assert get_folders_by_partition(table) == {str(may): initial_folders[str(may)]}
    with pytest.raises(ValueError, match="last days"):
        updates.backfill_trending(
            checkins_df, reviews_df, [date(2024, 6, 29)], str(tmp_path)
        )
