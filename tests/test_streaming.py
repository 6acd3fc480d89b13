"""Test that streaming results match batch results regardless of order, batching and restarts."""

import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starsift import cli
from starsift.analytics import checkins, reports, trending, words
from starsift.analytics.activity import filter_valid_reviews
from starsift.plans import SNAPSHOT_DATE
from starsift.plans.upkeep_sql import parsed_lines, upsert_query
from starsift.session import RECOMMENDED_SETTINGS
from starsift.sources.schemas import CHECKIN, REVIEW, USER
from starsift.sources.tables import Tables
from starsift.sources.versioned import VersionedFolder
from starsift.streaming import deliveries, reviews
from starsift.streaming.job import read_landing_stream
from starsift.streaming.keyed_table import KeyedTable, TotalsTable
from tests import odd_tables
from tests.support import assert_same_rows, rows_of, run_sql, write_rows


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def replay(spark, tmp_path):
    """Provide a function that runs a streaming job on the edge-case rows and returns its result.

    The rows are randomly split into three micro-batches. The second fails right after its first
    commit, forcing the job to replay a partially committed batch.
    """
    original_publish = VersionedFolder.publish
    landing_dir = tmp_path / "landing"

    def publish_and_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("stopped for the test")

    def run_job(job):
        is_review_stream = job.input_schema == REVIEW.schema
        rows = odd_tables.REVIEWS if is_review_stream else odd_tables.DELIVERY_LINES
        rows = random.Random(2).sample(rows, len(rows))

        def write_and_process_batch(batch_id):
            write_rows(
                landing_dir / f"{batch_id}.parquet", job.input_schema, rows[batch_id::3]
            )
            job.catch_up(read_landing_stream(spark, landing_dir, job.input_schema))

        write_and_process_batch(0)
        publish_patch = mock.patch.object(VersionedFolder, "publish", publish_and_fail)
        with publish_patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            write_and_process_batch(1)
        write_and_process_batch(2)
        return job.result()

    return run_job


def build_deduplication_sql(entity, columns):
    return f"""SELECT DISTINCT ON (exported_at, line) {", ".join(columns)}
        FROM ({parsed_lines(entity)}) WHERE status = 'accepted'"""


def test_ingest_deduplicates_and_quarantines_rejected_lines(
    spark, replay, odd_dir, tmp_path
):
    job = deliveries.IngestStream(spark, tmp_path)
    expected_sql = build_deduplication_sql(REVIEW, ["exported_at", *REVIEW.columns])
    assert_same_rows(replay(job), run_sql(expected_sql, odd_dir))
    rejected_sql = f"SELECT line_id, status FROM ({parsed_lines(REVIEW)}) WHERE status <> 'accepted'"
    assert_same_rows(
        job.quarantine.read().select("line_id", "status"),
        run_sql(rejected_sql, odd_dir),
    )


def test_user_details_use_latest_record(spark, replay, tables, odd_dir, tmp_path):
    job = deliveries.UserDetailsStream(
        spark, tmp_path, tables.user_profiles, SNAPSHOT_DATE
    )
    profiles_df = spark.createDataFrame(run_sql(upsert_query(USER), odd_dir)).select(
        *USER.columns
    )
    assert_same_rows(
        replay(job), reports.user_details(profiles_df, SNAPSHOT_DATE).toArrow()
    )


def test_checkin_peaks_deduplicate_redelivered_lines(
    spark, replay, tables, odd_dir, tmp_path
):
    job = deliveries.CheckinPeakStream(spark, tmp_path, tables.checkins)
    incoming_df = spark.createDataFrame(
        run_sql(build_deduplication_sql(CHECKIN, CHECKIN.columns), odd_dir)
    )
    combined_df = tables.checkins.union(incoming_df)
    counts_df = checkins.checkin_events(combined_df).groupBy("business_id").count()
    assert_same_rows(
        replay(job),
        counts_df.join(checkins.peak_checkin_times(combined_df), "business_id"),
    )


def test_trending_matches_batch_report(spark, replay, tables, tmp_path):
    static_dfs = tables.businesses, tables.checkins
    job = reviews.TrendingStream(spark, tmp_path, *static_dfs, SNAPSHOT_DATE)
    expected_df = trending.trending_businesses(
        *static_dfs, tables.reviews, SNAPSHOT_DATE
    )
    assert_same_rows(replay(job), expected_df.toArrow())


def test_top_words_include_counts_from_before_entering_top_k(
    spark, replay, tables, tmp_path
):
    job = reviews.WordCountStream(spark, tmp_path, tables.stop_words, k=3)
    expected_df = words.leading_words(
        words.word_counts(tables.reviews, tables.stop_words), 3
    )
    assert_same_rows(replay(job), expected_df.drop("rank").toArrow())


def test_daily_balance_aggregates_late_rows_by_event_date(
    spark, replay, tables, tmp_path
):
    is_positive = (F.col("stars") > 3).cast("int")
    reviews_by_day = filter_valid_reviews(tables.reviews, "stars").groupBy(
        F.to_date("written_at")
    )
    expected_df = reviews_by_day.agg(
        F.count("*"), F.sum(is_positive), F.avg(is_positive), F.avg("stars")
    )
    assert_same_rows(replay(reviews.DailyBalanceStream(spark, tmp_path)), expected_df)


def test_business_ratings_retract_superseded_reviews(
    spark, replay, tables, at_scale, tmp_path
):
    latest_reviews_df = (
        filter_valid_reviews(tables.reviews, "review_id", "business_id", "stars")
        .groupBy("business_id", "review_id")
        .agg(F.max(F.struct("written_at", "stars")).alias("last"))
    )
    expected_df = latest_reviews_df.groupBy("business_id").agg(
        F.count("*"), F.avg("last.stars"), F.max("last.written_at")
    )
    assert_same_rows(replay(reviews.BusinessRatingStream(spark, tmp_path)), expected_df)


def test_job_cannot_resume_with_different_settings(spark, tables, tmp_path):
    (tmp_path / "landing").mkdir()
    stream_df = read_landing_stream(spark, tmp_path / "landing", REVIEW.schema)
    reviews.WordCountStream(spark, tmp_path, tables.stop_words, k=3).catch_up(stream_df)
    with pytest.raises(ValueError, match="was started with"):
        reviews.WordCountStream(spark, tmp_path, tables.stop_words, k=5).catch_up(
            stream_df
        )


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, "key", max_folders=2)
    schema = "key string, n int"
    table.start_from(frame([("a", 0), ("a", 0), ("b", 0), (None, 0)], schema))
    for batch_id, rows in enumerate(
        [[("a", 1)], [("c", 2), ("c", 3)], [("a", 4), ("a", 5)]]
    ):
        table.upsert(frame(rows, schema), batch_id)
    table.upsert(frame([("b", 9)], schema), 1)
    expected = [("a", 4), ("a", 5), ("b", 0), ("c", 2), ("c", 3), (None, 0)]
    assert_same_rows(table.read(), expected)
    assert len(table.table.manifest()["folders"]) <= table.max_folders


def test_small_batches_are_compacted_without_rewriting_base_data(
    spark, frame, tmp_path
):
    table = TotalsTable(spark, tmp_path, "key", [F.sum("n").alias("n")])
    table.max_folders = 2
    table.start_from(spark.range(50_000).selectExpr("id AS key", "1L AS n"))
    (base_folder,) = table.table.manifest()["folders"]
    for batch_id in range(3):
        table.upsert(frame([(7, 10)], "key long, n long"), batch_id)
    assert table.table.manifest()["folders"][:-1] == [base_folder]
    assert rows_of(table.read().filter("n > 1")) == [(7, 31)]


def test_stream_runs_from_cli_with_recommended_state_store(
    spark, odd_dir, configure, tmp_path, capsys
):
    configure(RECOMMENDED_SETTINGS)
    write_rows(
        tmp_path / "landing" / "day" / "all.parquet", REVIEW.schema, odd_tables.REVIEWS
    )
    path_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        str(tmp_path / "job"),
    ]
    with pytest.raises(SystemExit, match="needs --data"):
        cli.main(["stream", "word-counts", *path_args], spark)
    cli.main(
        ["stream", "word-counts", *path_args, "--data", odd_dir, "--rows", "99"], spark
    )
    assert "tasty" in capsys.readouterr().out
