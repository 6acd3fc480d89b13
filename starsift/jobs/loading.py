"""Jobs that load raw input into typed tables and quarantine invalid records."""

import functools
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics import quality
from starsift.analytics.checkins import checkin_events, rejected_checkins
from starsift.concurrency import map_concurrently, run_concurrently
from starsift.sources import deliveries, filesystem
from starsift.sources.dumps import Dump, MissingFieldsError, load_dump, require_fields
from starsift.sources.literals import literal_frame
from starsift.sources.schemas import ENTITIES, Entity
from starsift.sources.scratch import materialize, release
from starsift.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def load_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write each entity's accepted lines to ``<table>.parquet`` and all others to ``quarantine``.

    Returns one ``(line_id, entity, status, record_id, filled_fields)`` row per line, as read back.
    """
    rejected_line = F.when(F.col("status") != deliveries.ACCEPTED, F.col("line"))
    parsed = materialize(
        deliveries.parse_all_lines(lines).withColumn("line", rejected_line)
    )

    def load_entity(entity: Entity) -> DataFrame:
        records = deliveries.accepted(parsed).filter(F.col("entity") == entity.name)
        stored = _write_and_read_back(
            records.select(f"{entity.table}.*", *deliveries.DELIVERY_COLUMNS),
            filesystem.join(output_dir, f"{entity.table}.parquet"),
        )
        non_null_count = sum(
            F.isnotnull(column).cast("long") for column in entity.columns
        )
        return stored.select(
            "line_id",
            F.lit(entity.name).alias("entity"),
            F.lit(deliveries.ACCEPTED).alias("status"),
            F.col(entity.key).alias("record_id"),
            non_null_count.alias("filled_fields"),
        )

    def write_quarantine() -> DataFrame:
        stored = _write_and_read_back(
            deliveries.rejected_lines(parsed), filesystem.join(output_dir, "quarantine")
        )
        return stored.select("line_id", "entity", "status")

    load_actions = [functools.partial(load_entity, entity) for entity in ENTITIES]
    results = run_concurrently(lines.sparkSession, *load_actions, write_quarantine)
    release(parsed)
    return _union_by_name(results)


def check_dump_fields(
    spark: SparkSession,
    paths: Mapping[str, str],
    field_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a dump of the four entities as the jobs do, and report each column's completeness.

    A column is ``missing`` if its ``source_field`` is ``present`` in none of the table's
    ``records``. In that case the whole dump is ``refused``, and the ``loaded`` count is null.
    """
    dumps = map_concurrently(
        spark,
        lambda entity: load_dump(spark, paths[entity.name], entity, field_names),
        ENTITIES,
    )
    try:
        require_fields(dumps)
    except MissingFieldsError as error:
        log.warning("%s", error)
        is_rejected = True
    else:
        is_rejected = False

    def get_field_stats(dump: Dump) -> list[tuple]:
        count_exprs = [F.count(name).alias(name) for name in dump.fields]
        loaded_counts = (
            {} if is_rejected else dump.records.agg(*count_exprs).first().asDict()
        )
        return [
            (dump.entity.table, name, field, dump.line_count, dump.present[name])
            + (name in dump.missing_columns(), is_rejected, loaded_counts.get(name))
            for name, field in dump.fields.items()
        ]

    return literal_frame(
        spark,
        [
            row
            for rows in map_concurrently(spark, get_field_stats, dumps)
            for row in rows
        ],
        "table_name string, field string, source_field string, records long, present long, "
        "missing boolean, refused boolean, loaded long",
    )


def validate_inputs(tables: Mapping[Entity, DataFrame], output_dir: str) -> DataFrame:
    """Write each table's invalid rows and their failed checks to a directory named after the table.

    Returns ``(table_name, check_name, failed, total)`` for every check, even if no rows fail it.
    """

    def validate_entity(entity: Entity) -> DataFrame:
        path = filesystem.join(output_dir, entity.table)
        invalid_rows = _write_and_read_back(quality.failing_rows(entity, tables), path)
        return quality.count_check_failures(entity, invalid_rows).select(
            F.lit(entity.table).alias("table_name"),
            "check_name",
            "failed",
            F.lit(tables[entity].count()).cast("long").alias("total"),
        )

    spark = next(iter(tables.values())).sparkSession
    return _union_by_name(map_concurrently(spark, validate_entity, tables))


def store_checkin_events(checkins: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``events`` (partitioned by year) and ``quarantine``; return the stored events."""
    spark = checkins.sparkSession
    events = VersionedTable(
        spark, filesystem.join(output_dir, "events"), partition_by="year"
    )
    quarantine = VersionedTable(spark, filesystem.join(output_dir, "quarantine"))
    by_year = checkin_events(checkins).withColumn("year", F.year("checked_in_at"))
    rejected = rejected_checkins(checkins)
    run_concurrently(
        spark, lambda: events.replace(by_year), lambda: quarantine.replace(rejected)
    )
    events.retire_replaced()
    quarantine.retire_replaced()
    return events.read().drop("year")


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )
