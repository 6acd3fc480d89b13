"""Parse check-in histories, compute peak times and merge histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.analytics.cities import business_cities
from starsift.functions.columns import all_not_null, prevent_filter_pushdown
from starsift.functions.lists import fields
from starsift.functions.times import (
    TIME_UNITS,
    month_label,
    parse_time,
    explode_time_parts,
)
from starsift.sources.sizing import ensure_parallelism

# Maximum number of entries that fit within the 2 GB size limit of a single string.
MAX_LIST_ENTRIES = 100_000_000

_ENTRY_SEPARATOR = ", "


def checkin_events(checkins: DataFrame) -> DataFrame:
    """Explode check-in histories into one ``(business_id, checked_in_at)`` row per valid entry."""
    ts = prevent_filter_pushdown(parse_time(F.col("entry")))
    return (
        _explode_checkin_entries(checkins)
        .select("business_id", ts.alias("checked_in_at"))
        .dropna()
    )


def is_invalid_entry(entry: Column) -> Column:
    """Return whether a history entry is non-blank and cannot be parsed as a timestamp."""
    return (F.trim(entry) != "") & parse_time(entry).isNull()


def rejected_checkins(checkins: DataFrame) -> DataFrame:
    """Return the records dropped by :func:`checkin_events` as ``(business_id, entry, reason)``.

    Blank entries are not reported.
    """
    reason = F.when(F.col("business_id").isNull(), "null_business_id").when(
        F.col("date").isNull(), "null_date"
    )
    rows = checkins.select(
        "business_id", F.col("date").alias("entry"), reason.alias("reason")
    )
    invalid_entries = _explode_checkin_entries(checkins).filter(
        is_invalid_entry(F.col("entry"))
    )
    return rows.dropna(subset="reason").unionByName(
        invalid_entries.withColumn("reason", F.lit("invalid_time"))
    )


def peaks() -> list[Column]:
    """Return mode aggregates for year, month, day and hour. Ties resolve to the smallest value.

    Partial aggregation keeps one counter per calendar value, so raw entries are never shuffled.
    """
    return [
        F.mode(extract_part("checked_in_at"), deterministic=True)
        .cast("long")
        .alias(unit)
        for unit, extract_part in TIME_UNITS.items()
    ]


def peak_checkin_times(checkins: DataFrame) -> DataFrame:
    """Compute the :func:`peaks` aggregates for each business."""
    return checkin_events(checkins).groupBy("business_id").agg(*peaks())


def count_checkins_by_time_unit(checkins: DataFrame) -> DataFrame:
    """Count ``checkins`` per ``(business_id, unit, value)``, e.g. unit ``hour`` and value 18."""
    return (
        checkin_events(checkins)
        .select("business_id", explode_time_parts(F.col("checked_in_at")))
        .groupBy("business_id", "unit", "value")
        .agg(F.count("*").alias("checkins"))
    )


def city_time_profile(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count check-ins per ``(city, unit, value)`` and compute their share of the city total.

    Businesses without a known city are grouped under a null city.
    """
    counts = (
        count_checkins_by_time_unit(checkins)
        .join(business_cities(businesses), "business_id", "left")
        .groupBy("city", "unit", "value")
        .agg(F.sum("checkins").alias("checkins"))
    )
    city_total = F.sum("checkins").over(Window.partitionBy("city", "unit"))
    return counts.withColumn("share", F.col("checkins") / city_total)


def merge_histories(
    existing: DataFrame, incoming: DataFrame, max_entries: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """Merge two history tables into one ascending list of distinct timestamps per business.

    Returns ``(business_id, date, entries, added)``, where ``added`` counts timestamps not in
    ``existing``. Timestamps are deduplicated, sorted and serialized per month, so the final
    aggregation only concatenates prebuilt strings, even for the busiest business. A history longer
    than ``max_entries`` does not fit in a single value and raises an error.
    """
    events = checkin_events(existing).withColumn("is_new", F.lit(False))
    events = events.unionByName(
        checkin_events(incoming).withColumn("is_new", F.lit(True))
    )
    deduped = events.groupBy("business_id", "checked_in_at").agg(
        F.min("is_new").alias("is_new")
    )
    sorted_timestamps = F.sort_array(F.collect_list("checked_in_at")).cast(
        "array<string>"
    )
    monthly_chunks = deduped.groupBy(
        "business_id", month_label(F.col("checked_in_at"))
    ).agg(
        F.array_join(sorted_timestamps, _ENTRY_SEPARATOR).alias("piece"),
        F.count("*").alias("entries"),
        F.count_if("is_new").alias("added"),
    )
    serialized = F.array_join(F.sort_array(F.collect_list("piece")), _ENTRY_SEPARATOR)
    error = F.raise_error(
        F.concat("business_id", F.lit(" has too many check-ins for one list"))
    )
    return monthly_chunks.groupBy("business_id").agg(
        F.when(F.sum("entries") <= max_entries, serialized)
        .otherwise(error)
        .alias("date"),
        F.sum("entries").alias("entries"),
        F.sum("added").alias("added"),
    )


def _explode_checkin_entries(checkins: DataFrame) -> DataFrame:
    histories = ensure_parallelism(checkins.filter(all_not_null("business_id", "date")))
    return histories.select(
        "business_id", F.explode(fields(F.col("date"))).alias("entry")
    )
