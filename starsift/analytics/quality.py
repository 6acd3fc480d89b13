"""Data quality checks for input rows that the reports would drop, duplicate or fail to join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.analytics.checkins import is_invalid_entry
from starsift.functions.columns import all_not_null, any_of, sum_or_zero
from starsift.functions.lists import fields
from starsift.functions.ratings import explode_entity_ids
from starsift.functions.times import is_invalid_time
from starsift.operators.joins import hot_keys, lookup, salted_join
from starsift.sources.schemas import BUSINESS, CHECKIN, REVIEW, USER, Entity
from starsift.sources.scratch import materialize

# Parent entities referenced by each entity's foreign keys.
_PARENT_ENTITIES = {CHECKIN: (BUSINESS,), REVIEW: (BUSINESS, USER)}
_STARS_COLUMNS = {BUSINESS: "stars", REVIEW: "stars", USER: "average_stars"}
_TIME_COLUMNS = {REVIEW: "date", USER: "member_since"}


def get_check_names(entity: Entity) -> list[str]:
    """Return the names of the checks that apply to an entity's table."""
    foreign_key_checks = [
        f"unknown_{parent.name}" for parent in _PARENT_ENTITIES.get(entity, ())
    ]
    return [
        *_row_level_checks(entity),
        *foreign_key_checks,
        "repeated_key",
        "repeated_row",
    ]


def failing_rows(entity: Entity, tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the distinct rows that fail any check, with their ``copies`` and ``failed_checks``.

    Duplicate and orphaned keys are found first from the key columns alone, then joined back in a
    single table scan. Only flagged rows need a full-row comparison, since a duplicate row always
    has a duplicate or null key.
    """
    table = tables[entity]
    key_counts = table.filter(all_not_null(entity.key)).groupBy(entity.key).count()
    failing_keys = {
        "repeated_key": key_counts.filter(F.col("count") > 1).select(entity.key)
    }
    for parent in _PARENT_ENTITIES.get(entity, ()):
        foreign_keys = (
            table.select(parent.key).filter(all_not_null(parent.key)).distinct()
        )
        parent_keys = tables[parent].select(parent.key).distinct()
        failing_keys[f"unknown_{parent.name}"] = foreign_keys.join(
            parent_keys, parent.key, "anti"
        )

    checks, flagged = _row_level_checks(entity), table
    for name, ids in failing_keys.items():
        key_flags = materialize(ids).withColumn(name, F.lit(True))
        flagged = lookup(flagged, key_flags, ids.columns[0], "left", probe=table)
        checks[name] = F.col(name)

    failed_checks = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in checks.items()])
    )
    invalid_rows = flagged.filter(any_of(checks.values()))
    row_counts = invalid_rows.groupBy(
        *entity.columns, failed_checks.alias("failed")
    ).count()
    with_duplicate_check = F.when(
        F.col("count") > 1, F.array_append("failed", "repeated_row")
    )
    return row_counts.select(
        *entity.columns,
        F.col("count").alias("copies"),
        with_duplicate_check.otherwise(F.col("failed")).alias("failed_checks"),
    )


def count_check_failures(entity: Entity, failures: DataFrame) -> DataFrame:
    """Aggregate :func:`failing_rows` output into ``(check_name, failed)`` for each entity check.

    The first occurrence of a duplicated row or key is not counted as a duplicate.
    """

    def has_failed(name: str) -> Column:
        return F.array_contains("failed_checks", name)

    copies = F.col("copies")
    counts = {
        name: sum_or_zero(F.when(has_failed(name), copies))
        for name in get_check_names(entity)
    }
    counts["repeated_row"] -= F.count_if(has_failed("repeated_row"))
    counts["repeated_key"] -= F.count_distinct(
        F.when(has_failed("repeated_key"), F.col(entity.key))
    )
    totals = failures.agg(*[count.alias(name) for name, count in counts.items()])
    return totals.unpivot([], list(counts), "check_name", "failed")


def reconcile_review_totals(
    businesses: DataFrame, users: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each business and user row's stored review count and stars against its reviews.

    An id found only in ``reviews`` gets one row with null stored values.
    """
    review_stats = materialize(
        reviews.select(explode_entity_ids(), "stars")
        .filter(all_not_null("id"))
        .groupBy("kind", "id")
        .agg(F.count("*").alias("actual_count"), F.avg("stars").alias("actual_stars"))
    )
    actual_count = F.coalesce("actual_count", F.lit(0))

    def reconcile_entity(entity: Entity, table: DataFrame) -> DataFrame:
        stored = table.filter(all_not_null(entity.key)).select(
            F.col(entity.key).alias("id"),
            F.col("review_count").alias("stored_count"),
            F.col(_STARS_COLUMNS[entity]).alias("stored_stars"),
        )
        actual = review_stats.filter(F.col("kind") == entity.name)
        return salted_join(stored, actual, "id", "full", hot_keys(stored, "id")).select(
            F.lit(entity.name).alias("kind"),
            "id",
            "stored_count",
            actual_count.alias("actual_count"),
            (F.col("stored_count") - actual_count).alias("count_gap"),
            "stored_stars",
            "actual_stars",
        )

    return reconcile_entity(BUSINESS, businesses).unionByName(
        reconcile_entity(USER, users)
    )


def _row_level_checks(entity: Entity) -> dict[str, Column]:
    """Return the failure condition for each row-level check, keyed by check name."""
    checks = {
        "null_key": ~all_not_null(entity.key),
        "any_null": ~all_not_null(*entity.columns),
    }
    if entity in _STARS_COLUMNS:
        checks["stars_range"] = ~F.col(_STARS_COLUMNS[entity]).between(1, 5)
    if entity in _TIME_COLUMNS:
        checks["invalid_time"] = is_invalid_time(F.col(_TIME_COLUMNS[entity]))
    if entity == CHECKIN:
        checks["invalid_time"] = F.exists(fields(F.col("date")), is_invalid_entry)
    return checks
