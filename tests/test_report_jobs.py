"""End-to-end tests for the report, exploration and model jobs, mostly run through the CLI."""

import collections
import csv
import json
import logging
from datetime import date
from unittest import mock

import pytest

from starsift import cli
from starsift.analytics import insights, reports, trending
from starsift.jobs.reports import run_report_job
from starsift.models.recommender import RatingModel
from starsift.plans import SNAPSHOT_DATE, reports_sql
from starsift.plans.recommending_sql import COLD_START_COVERAGE
from starsift.sources.csv_files import read_csv
from starsift.sources.dumps import MissingFieldsError, load_dump
from starsift.sources.report_files import (
    BUSINESS_BY_CITY,
    BUSINESS_CHECKINS,
    REPORTS,
    USER_DETAILS,
    Report,
)
from starsift.sources.schemas import BUSINESS, CHECKIN, ENTITIES, REVIEW, USER
from starsift.sources.tables import Tables, read_stop_words
from starsift.sources.versioned import VersionedTable
from tests import odd_tables
from tests.support import assert_same_rows, get_file_mtimes, rows_of, run_sql, sql_of

REPORT_SQL = {
    "businessByReviews": reports_sql.BUSINESS_RANKING,
    "businessByCity": reports_sql.BUSINESS_BY_CITY,
    "businessByIsOpen": reports_sql.BUSINESS_BY_STATUS,
    "businessCheckins": reports_sql.BUSINESS_CHECKINS,
    "topReviews": reports_sql.WORD_COUNTS_POSITIVE,
    "worstReviews": reports_sql.WORD_COUNTS_NEGATIVE,
    "userDetails": reports_sql.USER_DETAILS,
    "trendingBusiness": reports_sql.TRENDING_BUSINESSES,
    "checkinStats": reports_sql.CHECKIN_PEAKS,
}


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    """Write the edge-case tables (JSON Lines with an extra field) and stop words; return paths."""
    dump_dir = tmp_path_factory.mktemp("dump")
    paths = {}
    for entity in ENTITIES:
        rows = odd_tables.TABLES[entity.table]
        records = [
            dict(zip(entity.columns, row, strict=True), extra=[1]) for row in rows
        ]
        paths[entity.name] = dump_dir / f"{entity.name}.json"
        paths[entity.name].write_text("\n".join(map(json.dumps, records)))
    paths["stop-words"] = dump_dir / "stop.txt"
    paths["stop-words"].write_text(
        "\n".join(word for (word,) in odd_tables.TABLES["stop_words"])
    )
    return paths


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns its full result as a DataFrame."""

    def run_command(*args):
        result_path = str(tmp_path_factory.mktemp("result") / "rows")
        cli.main([*map(str, args), "--save", result_path], spark)
        return spark.read.parquet(result_path)

    return run_command


@pytest.fixture(scope="module")
def write_reports(run, dump):
    input_args = [arg for name, path in dump.items() for arg in (f"--{name}", path)]
    return lambda output_dir, *flags: run(
        "reports", *input_args, "--output", output_dir, *flags
    )


def assert_reports_match_expected(spark, output_dir, data_dir):
    for report in REPORTS:
        part_files = sorted((output_dir / report.name).glob("part-*"))
        rows = [
            row
            for p in part_files
            for row in rows_of(read_csv(spark, p, report.schema, True))
        ]
        assert_same_rows(
            rows, run_sql(REPORT_SQL[report.name], data_dir), bool(report.order)
        )


def test_single_file_reports_are_sorted_and_never_overwritten(
    spark, write_reports, odd_dir, tmp_path
):
    summary_df = write_reports(tmp_path, "--as-of", SNAPSHOT_DATE, "--single-file")
    assert_reports_match_expected(spark, tmp_path, odd_dir)
    assert len(list(tmp_path.glob("*/part-*"))) == 9
    expected = [
        (name, "written", len(run_sql(sql, odd_dir)))
        for name, sql in REPORT_SQL.items()
    ]
    assert_same_rows(summary_df, expected)

    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        write_reports(tmp_path, "--as-of", SNAPSHOT_DATE)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_resume_rewrites_only_incomplete_reports(
    spark, dump, write_reports, odd_dir, tmp_path
):
    stop_words = read_stop_words(spark, dump["stop-words"])
    run_report_job(spark, dump, tmp_path, SNAPSHOT_DATE, stop_words, only=REPORTS[:4])
    completed_mtimes = get_file_mtimes(tmp_path)
    failing_df = spark.range(8).selectExpr(
        "'stale' AS word", "if(id < 7, id, raise_error('stop'))"
    )
    with pytest.raises(Exception, match="stop"):
        Report(REPORTS[4].name, REPORTS[4].schema).write(failing_df, tmp_path)
    assert not (tmp_path / "topReviews").exists()
    # Simulate a killed run that left truncated files in a report directory and a staging directory.
    for dir_name in ("topReviews", "temporary-killed"):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "part-00000-cut.csv").write_text(
            "word,count\ncut-off,1\ncut"
        )

    actions = dict(
        rows_of(write_reports(tmp_path, "--resume").select("report", "action"))
    )
    assert [actions[report.name] for report in REPORTS] == ["kept"] * 4 + [
        "written"
    ] * 5
    assert completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_reports_match_expected(spark, tmp_path, odd_dir)
    assert not list(tmp_path.glob("*/part-00000-cut.csv"))
    assert (
        rows_of(write_reports(tmp_path, "--resume").select("action")) == [("kept",)] * 9
    )

    next((tmp_path / "userDetails").glob("part-*")).unlink()
    rewritten_df = (
        write_reports(tmp_path, "--resume").filter("action = 'written'").drop("action")
    )
    assert rows_of(rewritten_df) == [
        ("userDetails", len(run_sql(reports_sql.USER_DETAILS, odd_dir)))
    ]
    with pytest.raises(ValueError, match="as of 2024-06-30"):
        write_reports(tmp_path, "--resume", "--as-of", "2024-07-31")


def test_resume_loads_only_dumps_for_incomplete_reports(spark, dump, odd_dir, tmp_path):
    stop_words = read_stop_words(spark, dump["stop-words"])
    loaded = []
    for num_reports in range(1, len(REPORTS) + 2):
        with mock.patch("starsift.jobs.reports.load_dump", wraps=load_dump) as load_spy:
            selected = REPORTS[:num_reports]
            run_report_job(
                spark,
                dump,
                tmp_path,
                SNAPSHOT_DATE,
                stop_words,
                resume=True,
                only=selected,
            )
        loaded.append(
            " ".join(sorted(call.args[2].name for call in load_spy.call_args_list))
        )
    assert loaded[:6] == ["business"] * 3 + ["business checkin", "review", "review"]
    assert loaded[6:] == ["user", "business checkin review", "business checkin", ""]
    assert_reports_match_expected(spark, tmp_path, odd_dir)


def test_quarantined_lines_persist_after_failure_and_rejected_resume(
    spark, dump, tmp_path
):
    # The truncated lines are synthetic test data.
    paths = {**dump, "user": tmp_path / "user.json"}
    output_dir = tmp_path / "reports"
    paths["user"].write_text(dump["user"].read_text() + '\n{"user_id": "cut')
    selected = [BUSINESS_BY_CITY, USER_DETAILS]
    with mock.patch.object(reports, "business_by_city", side_effect=OSError):
        with pytest.raises(OSError):
            run_report_job(spark, paths, output_dir, SNAPSHOT_DATE, only=selected)
    summary_df = run_report_job(spark, paths, output_dir, resume=True, only=selected)
    assert rows_of(summary_df.select("action")) == [("written",), ("kept",)]

    (output_dir / "userDetails" / "_SUCCESS").unlink()
    paths["user"].write_text(dump["user"].read_text() + '\n{"user_id": "later')
    with pytest.raises(ValueError, match="as of 2024-06-30"):
        run_report_job(
            spark, paths, output_dir, date(2024, 7, 31), resume=True, only=selected
        )
    quarantined_df = VersionedTable(spark, output_dir / "_quarantine" / "user").read()
    assert rows_of(quarantined_df) == [('{"user_id": "cut',)]


def test_resume_does_not_overwrite_directory_with_unrelated_files(
    write_reports, tmp_path
):
    (tmp_path / "topReviews").mkdir()
    (tmp_path / "topReviews" / "notes.txt").write_text("not a report")
    with pytest.raises(FileExistsError):
        write_reports(tmp_path, "--resume")
    assert [path.name for path in get_file_mtimes(tmp_path)] == ["notes.txt"]


def test_counts_large_checkin_history_and_quarantines_malformed_line(
    spark, dump, tmp_path
):
    # Synthetic test data: a business with a million check-ins, and a truncated line.
    business = dict(
        zip(BUSINESS.columns, ("busy", "Busy", "Aston", 4.0, 1, 1), strict=True)
    )
    history = {
        "business_id": "busy",
        "date": ", ".join(["2024-01-01 12:00:00"] * 1_000_000),
    }
    paths = {
        **dump,
        "business": tmp_path / "business.json",
        "checkin": tmp_path / "checkin.json",
    }
    paths["business"].write_text(json.dumps(business) + '\n{"business_id": "cut')
    paths["checkin"].write_text(json.dumps(history))

    selected = [BUSINESS_BY_CITY, BUSINESS_CHECKINS]
    output_dir = tmp_path / "reports"
    run_report_job(spark, paths, output_dir, SNAPSHOT_DATE, only=selected)
    actual = [rows_of(report.read(spark, output_dir)) for report in selected]
    assert actual == [[("Aston", 1)], [("Busy", "Aston", 1, 1, 4.0, 1_000_000)]]
    quarantined_df = VersionedTable(
        spark, output_dir / "_quarantine" / "business"
    ).read()
    assert rows_of(quarantined_df) == [('{"business_id": "cut',)]


def test_jobs_reject_dump_with_missing_field_before_writing(
    run, write_reports, dump, tmp_path
):
    with pytest.raises(MissingFieldsError, match="'joined'.*--field member_since"):
        write_reports(tmp_path, "--field", "member_since", "joined")
    for job in ("sentiment", "recommender"):
        with pytest.raises(MissingFieldsError, match="'rating'.*--field stars"):
            run(
                job,
                "--review",
                dump["review"],
                "--model",
                tmp_path,
                "--field",
                "stars",
                "rating",
            )
    assert not get_file_mtimes(tmp_path)


def test_month_end_reports_changes_from_deliveries(
    spark, run, write_reports, odd_dir, tmp_path
):
    def count_row_occurrences(report, reports_dir):
        return collections.Counter(
            rows_of(read_csv(spark, report.path(reports_dir), report.schema))
        )

    june_dir = tmp_path / "june"
    july_dir = tmp_path / "july"
    write_reports(june_dir, "--as-of", SNAPSHOT_DATE)
    mtimes_before = get_file_mtimes(june_dir)
    path_args = "--data", odd_dir, "--earlier-reports", june_dir, "--output", july_dir
    summary = {
        row[0]: row[1:]
        for row in rows_of(run("month-end", *path_args, "--as-of", SNAPSHOT_DATE))
    }
    assert (
        get_file_mtimes(june_dir) == mtimes_before
        and summary["businessByReviews"][3] > 0
    )
    for report in REPORTS:
        before = count_row_occurrences(report, june_dir)
        after = count_row_occurrences(report, july_dir / "reports")
        counters = before, after, before & after, after - before, before - after
        assert summary[report.name] == tuple(counter.total() for counter in counters)
        schema = f"{report.schema}, unchanged long, added long, removed long"
        changes = rows_of(read_csv(spark, report.path(july_dir / "changes"), schema))
        assert {row[:-3]: row[-2] + row[-1] for row in changes} == counters[
            3
        ] + counters[4]
    with pytest.raises(FileExistsError):
        run("month-end", *path_args, "--as-of", SNAPSHOT_DATE)


def test_empty_inputs_produce_nine_header_only_reports(spark, tmp_path):
    (tmp_path / "empty.json").write_text("")
    paths = {entity.name: tmp_path / "empty.json" for entity in ENTITIES}
    summary_df = run_report_job(spark, paths, tmp_path / "reports")
    assert rows_of(summary_df.select("row_count")) == [(0,)] * 9
    (part_file,) = (tmp_path / "reports" / "businessByCity").glob("part-*")
    assert list(csv.reader(part_file.read_text().splitlines())) == [["city", "count"]]


def test_explore_on_multi_file_reports_matches_table_queries(
    spark, run, write_reports, odd_dir, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_reports(tmp_path / "reports", "--as-of", SNAPSHOT_DATE)
    assert len(list((tmp_path / "reports" / "businessByReviews").glob("part-*"))) > 1
    assert_reports_match_expected(spark, tmp_path / "reports", odd_dir)

    summary_df = run(
        "explore", "--reports", tmp_path / "reports", "--output", tmp_path / "charts"
    )
    assert summary_df.count() == 17
    for name, row_count in rows_of(summary_df):
        expected = run_sql(sql_of(cli.get_named_queries()[name]), odd_dir)
        schema = spark.createDataFrame(expected).schema
        assert row_count == len(expected)
        assert_same_rows(
            read_csv(spark, tmp_path / "charts" / name, schema, True), expected
        )


def test_recommender_job(spark, run, dump, odd_dir, tmp_path):
    (metrics,) = run(
        "recommender", "--review", dump["review"], "--model", tmp_path
    ).collect()
    coverage = {
        row[:2]: row[2] for row in rows_of(run_sql(COLD_START_COVERAGE, odd_dir))
    }
    assert (metrics.test_rows, metrics.scored_rows) == (
        sum(coverage.values()),
        coverage[True, True],
    )
    assert metrics.r2 == pytest.approx(1 - metrics.rmse**2 / metrics.stars_variance)
    factors = RatingModel.load(spark, tmp_path).factors
    assert factors.groupBy().sum("train_rows").first()[0] == 2 * metrics.train_rows


def test_model_jobs_meet_quality_thresholds_on_sample_data(
    spark, run, sample_dir, tmp_path
):
    Tables(spark, sample_dir).reviews.write.json(str(tmp_path / "reviews"))
    sentiment_metrics, rating_metrics = (
        max(
            run(
                job, "--review", tmp_path / "reviews", "--model", tmp_path / job
            ).collect()
        )
        for job in ("sentiment", "recommender")
    )
    assert (
        sentiment_metrics.train_rows >= 5000
        and min(sentiment_metrics.precision, sentiment_metrics.recall) >= 0.75
    )
    assert rating_metrics.r2 >= 0.25


def test_named_queries_run_from_cli(spark, run, odd_dir, tmp_path, capsys):
    args = ["--data", odd_dir, "--output", tmp_path, "--as-of", "2030-01-01"]
    assert (
        run("query", "user_details", *args).groupBy().max("member_for").first()[0] == 24
    )
    assert (tmp_path / "userDetails" / "_SUCCESS").exists()
    cli.main(["query", "status_share", "--data", odd_dir], spark)
    assert "closed" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --output"):
        run("query", "status_share", "--data", odd_dir, "--output", tmp_path)


def test_trending_applies_rule_and_optionally_keeps_unknown_ids(frame):
    businesses = frame([("b1", "Alpha", "Aston", 4.5, 1, 1)], BUSINESS)
    checkins = frame(
        [("b1", "2018-02-28 09:00:00, 2018-03-01, 2019-03-01 18:00:00")], CHECKIN
    )
    dates = {"b1": ["2018-01-31", "2018-02-01", "2019-06-01"], "b9": ["2019-01-01"] * 2}
    reviews = frame(
        [("r", "u", b, 4.0, day, "") for b in dates for day in dates[b]], REVIEW
    )
    rule = trending.TrendingRule(reviews_over=1, checkins_over=1)
    inputs = businesses, checkins, reviews, date(2019, 2, 28), rule
    for keep_unknown_ids, expected_id in ((False, None), (True, "b9")):
        assert_same_rows(
            trending.trending_businesses(*inputs, keep_unknown_ids=keep_unknown_ids),
            [("b1", "Alpha", "Aston", 2, 2), (expected_id, None, None, 2, None)],
        )


def test_report_quirks_can_be_disabled(frame):
    users = frame([("u", 1, 3.0, "2018-12-31 23:59:59", "None")], USER)
    details = reports.user_details(users, date(2019, 1, 1), no_friends_markers=["None"])
    assert rows_of(details) == [("u", 1, 3.0, 1, 0)]

    reviews = frame([(5.0, '"Great"')], "stars double, text string")
    stop_words = frame([], "word string")
    assert rows_of(reports.frequent_words(reviews, stop_words, True)) == [
        ("", 1),
        ("great", 1),
    ]
    non_empty_words = reports.frequent_words(
        reviews, stop_words, True, empty_word=False
    )
    assert rows_of(non_empty_words) == [("great", 1)]

    checkins = frame([("b9", "2019-01-03 23:00:00, 2018-01-02 23:00:00")], CHECKIN)
    peaks = reports.checkin_peaks(frame([], BUSINESS), checkins, keep_unknown_ids=True)
    assert rows_of(peaks) == [("b9", None, 2018, 1, 2, 23)]
    with pytest.raises(ValueError, match="week"):
        insights.peak_time_distribution(peaks, ["week"])
