"""Parse delivered JSON lines into typed records, with a rejection reason for each invalid line.

A line's ``status`` is the first of these that applies:

``unknown_entity``
    The line belongs to none of the four entities.
``blank``
    The line is null or contains only whitespace.
``malformed``
    The line is not exactly one complete JSON object.
``wrong_type``
    A field in the entity's schema is neither null nor of the declared type.
``accepted``
    Missing fields are null, extra fields are ignored, and a duplicate field takes its last value.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import strict_json
from starsift.functions.columns import all_not_null, any_of, prevent_filter_pushdown
from starsift.sources.schemas import DELIVERY_LINES, ENTITIES, Entity
from starsift.sources.sizing import ensure_parallelism

ACCEPTED = "accepted"
# Columns that order the versions of a record, highest precedence first.
DELIVERY_COLUMNS = ("exported_at", "line_id")
QUARANTINE_COLUMNS = ("line_id", "entity", "file_name", "exported_at", "line", "status")


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse one entity's lines, adding ``status`` and the entity's columns."""
    parsed_df = _with_parsed_json(
        lines_df.filter(F.col("entity") == entity.name), entity.columns
    )
    status, values = _extract_status_and_values(entity)
    return parsed_df.select(*lines_df.columns, status.alias("status"), *values)


def parse_all_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every line once, adding ``status`` and one struct column per entity table."""
    status, records = F.lit("unknown_entity"), []
    for entity in ENTITIES:
        is_entity, (entity_status, values) = F.col(
            "entity"
        ) == entity.name, _extract_status_and_values(entity)
        status = F.when(is_entity, entity_status).otherwise(status)
        records.append(F.when(is_entity, F.struct(*values)).alias(entity.table))
    field_names = sorted({column for entity in ENTITIES for column in entity.columns})
    return _with_parsed_json(lines_df, field_names).select(
        *lines_df.columns, status.alias("status"), *records
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(F.col("status") == ACCEPTED)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, in the quarantine schema."""
    return parsed_df.filter(F.col("status") != ACCEPTED).select(*QUARANTINE_COLUMNS)


def unknown_entity_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a null or unknown entity, in the quarantine schema."""
    is_known = F.col("entity").isin([entity.name for entity in ENTITIES])
    unknown_df = lines_df.filter(~is_known.eqNullSafe(True))
    return rejected_lines(unknown_df.withColumn("status", F.lit("unknown_entity")))


def latest_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest accepted record for each non-null key, with its ``DELIVERY_COLUMNS``."""
    record = F.struct(*entity.columns[1:], *DELIVERY_COLUMNS)
    return (
        accepted(parsed_df)
        .filter(all_not_null(entity.key))
        .groupBy(entity.key)
        .agg(F.max_by(record, F.struct(*DELIVERY_COLUMNS)).alias("record"))
        .select(entity.key, "record.*")
    )


def with_null_delivery_columns(df: DataFrame) -> DataFrame:
    """Add null ``DELIVERY_COLUMNS`` to dump rows, so any delivered record counts as newer."""
    return df.withColumns(
        {
            name: F.lit(None).cast(DELIVERY_LINES[name].dataType)
            for name in DELIVERY_COLUMNS
        }
    )


def newer_records(
    latest_df: DataFrame, stored_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return records newer than all stored rows for their key; ``replaces`` flags existing keys."""
    version = F.struct(*DELIVERY_COLUMNS)
    stored_versions_df = stored_df.groupBy(entity.key).agg(
        F.max(version).alias("stored")
    )
    return (
        latest_df.join(stored_versions_df, entity.key, "left")
        .filter(F.col("stored").isNull() | (version > F.col("stored")))
        .select(*latest_df.columns, F.col("stored").isNotNull().alias("replaces"))
    )


def field_types(lines_df: DataFrame) -> DataFrame:
    """Count top-level fields by JSON type to detect schema drift.

    Returns ``(entity, field, json_type, line_count, first_line_id, declared)``.
    """
    parsed_df = _with_parsed_json(lines_df)
    literals = strict_json.field_literals(
        strict_json.get_single_object(F.col("parsed"))
    )
    is_declared = any_of(
        (F.col("entity") == entity.name) & F.col("field").isin(entity.columns)
        for entity in ENTITIES
    )
    return (
        parsed_df.select("entity", "line_id", F.inline(literals))
        .groupBy(
            "entity",
            "field",
            strict_json.literal_type(F.col("literal")).alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
        .withColumn("declared", is_declared)
    )


def _with_parsed_json(
    lines_df: DataFrame, field_names: Iterable[str] | None = None
) -> DataFrame:
    parsed = prevent_filter_pushdown(strict_json.parse_line(F.col("line"), field_names))
    return ensure_parallelism(lines_df).withColumn("parsed", parsed)


def _extract_status_and_values(entity: Entity) -> tuple[Column, list[Column]]:
    """Build the status and typed value columns from ``parsed``, using the entity's schema."""
    record = strict_json.get_single_object(F.col("parsed"))
    values, type_mismatches = [], []
    for field in entity.schema:
        literal = strict_json.field_literal(record, field.name)
        value = strict_json.literal_value(literal, field.dataType)
        values.append(value.alias(field.name))
        type_mismatches.append(literal.isNotNull() & value.isNull())
    status = (
        F.when(strict_json.is_blank(F.col("line")), "blank")
        .when(record.isNull(), "malformed")
        .when(any_of(type_mismatches), "wrong_type")
        .otherwise(ACCEPTED)
    )
    return status, values
