"""Queries that load, validate and update the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from starsift.analytics import quality
from starsift.jobs import loading, updates
from starsift.sources import deliveries
from starsift.sources.csv_files import read_csv, write_csv
from starsift.sources.schemas import BUSINESS, ENTITIES
from starsift.sources.scratch import new_scratch_path
from starsift.sources.tables import Tables


def json_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered JSON lines into four typed tables and return each line's status."""
    lines_df = Tables(spark, data_dir).delivery_lines
    return loading.load_deliveries(
        lines_df, output or new_scratch_path(spark, "deliveries")
    )


def json_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the delivered JSON lines to detect schema drift."""
    return deliveries.field_types(Tables(spark, data_dir).delivery_lines)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the businesses as CSV and read them back."""
    path = output or new_scratch_path(spark, "businesses-csv")
    write_csv(Tables(spark, data_dir).businesses, path)
    return read_csv(spark, path, BUSINESS.schema)


def input_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and write out the rows that the reports would drop, duplicate or fail to join."""
    tables = {entity: Tables(spark, data_dir).entity(entity) for entity in ENTITIES}
    return loading.validate_inputs(
        tables, output or new_scratch_path(spark, "failing-rows")
    )


def stored_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored review counts and stars against aggregates of the reviews table."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_review_totals(
        tables.businesses, tables.user_profiles, tables.reviews
    )


def checkin_event_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the check-in histories into a table with one row per check-in."""
    checkins_df = Tables(spark, data_dir).checkins
    return loading.store_checkin_events(
        checkins_df, output or new_scratch_path(spark, "checkin-events")
    )


def checkin_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge delivered and stored check-ins into one deduplicated history per business."""
    tables = Tables(spark, data_dir)
    table_dir = output or new_scratch_path(spark, "checkin-histories")
    return updates.merge_checkin_deliveries(
        tables.checkins, tables.delivery_lines, table_dir
    )


def business_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered business records into the stored business table."""
    store = updates.RecordStore(
        spark, output or new_scratch_path(spark, "business-store"), BUSINESS
    )
    return _merged(store, Tables(spark, data_dir))


def review_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the delivered reviews, rewriting only the affected month partitions."""
    store = updates.ReviewStore(
        spark, output or new_scratch_path(spark, "review-store")
    )
    return _merged(store, Tables(spark, data_dir))


def city_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the stored city totals before and after merging the delivered business changes."""
    tables = Tables(spark, data_dir)
    totals = updates.CityTotals(
        spark, output or new_scratch_path(spark, "business-store")
    )
    totals.businesses.start_from(tables.businesses)
    before_df = totals.refresh()
    totals.businesses.merge(tables.delivery_lines)
    return updates.compare_city_totals(before_df, totals.refresh())


def _merged(store: updates.RecordStore, tables: Tables) -> DataFrame:
    store.start_from(tables.entity(store.entity))
    store.merge(tables.delivery_lines)
    return store.read()
