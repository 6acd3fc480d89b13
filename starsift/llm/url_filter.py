"""Point-in-time filtering of web captures against URL blocklists.

Domains change owners and lists get corrected, so the current list misclassifies an old crawl. Each
list's dated entries are converted to validity intervals, and an as-of join finds the rules that
were active at fetch time.

A pattern is a host with an optional path: ``example.org/forum`` matches ``/forum`` and its subpaths
on that host and its subdomains. Hosts are compared case-insensitively. Schemes, usernames, ports,
query strings, fragments and empty path segments are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.columns import all_not_null
from starsift.llm.corpus import store, store_with_row_id
from starsift.operators.joins import lookup

# Valid actions in increasing order of precedence, which breaks ties between same-day entries.
ACTIONS = ("remove", "allow", "block")

_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # Scheme and user.
    r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*"  # Host and port.
    r"([^?#\s]*)"  # Path.
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    ``entries`` has ``(list_name, pattern, action, dated, expires)``; the last two are dates. An
    entry is valid until it expires or is superseded by the next entry for the same list and
    pattern. ``valid_to`` is exclusive, and null for open-ended intervals.

    Entries without a host, a date or a known action are ignored, duplicates count once, and a null
    ``list_name`` is treated as its own list.
    """
    pattern = F.col("pattern")
    valid_entries = entries.filter(
        all_not_null("dated") & F.col("action").isin(*ACTIONS)
    )
    valid_entries = valid_entries.filter(F.size(_host_labels(pattern)) > 0)
    ranked_entry = F.struct(
        F.array_position(F.lit(list(ACTIONS)), F.col("action")),
        F.isnull("expires"),
        F.col("expires").cast("date").alias("expires"),
        "action",
    )
    # Keep one entry per day so window partitions stay small even for frequently updated patterns.
    daily_entries = valid_entries.groupBy(
        "list_name",
        _build_pattern(_host_labels(pattern), _path_segments(pattern)).alias("pattern"),
        F.col("dated").cast("date").alias("valid_from"),
    ).agg(F.max(ranked_entry).alias("entry"))
    history_window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    valid_to = F.least(
        "entry.expires", F.lead("valid_from").over(history_window)
    ).alias("valid_to")
    intervals = daily_entries.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each ``(page_id, url, fetched_at)`` row with ``blocked`` and the applied rule's interval.

    Rules active on the fetch date are ranked by longest host, then longest path, then block before
    allow, then list name. If no active rule matches, as with a null or hostless URL or a null
    timestamp, the interval columns are null and the capture is not blocked. Duplicate rows are
    evaluated independently.
    """
    intervals = validity_intervals(entries)
    interval = F.struct("list_name", "pattern", "action", "valid_from", "valid_to")
    pattern = F.col("pattern")
    ranked_rule = F.struct(
        -F.size(_host_labels(pattern)),
        -F.size(_path_segments(pattern)),
        F.col("action") != "block",
        interval.alias("interval"),
    )
    timelines = store(
        intervals.groupBy("pattern").agg(F.collect_list(ranked_rule).alias("timeline"))
    )
    depths = timelines.agg(
        F.max(F.size(_host_labels(pattern))), F.max(F.size(_path_segments(pattern)))
    )
    max_labels, max_segments = depths.fillna(0).first()

    captures_with_id = store_with_row_id(
        captures.select("page_id", "url", "fetched_at"), "capture"
    )
    url = F.col("url")
    parsed = captures_with_id.withColumns(
        {"labels": _host_labels(url), "segments": _path_segments(url)}
    )
    candidate_patterns = _covering_patterns(
        F.col("labels"), F.col("segments"), max_labels, max_segments
    )
    candidates = parsed.filter(F.size("labels") > 0).select(
        "capture",
        F.to_date("fetched_at").alias("day"),
        F.explode(candidate_patterns).alias("pattern"),
    )

    def is_active(rule: Column) -> Column:
        start = rule["interval"]["valid_from"]
        end = rule["interval"]["valid_to"]
        return (start <= F.col("day")) & (end.isNull() | (F.col("day") < end))

    best_match = F.min(F.array_min(F.filter("timeline", is_active)))["interval"].alias(
        "interval"
    )
    matched_rules = (
        lookup(candidates, timelines, "pattern").groupBy("capture").agg(best_match)
    )
    blocked = F.col("interval.action").eqNullSafe("block").alias("blocked")
    joined = captures_with_id.join(matched_rules, "capture", "left")
    return joined.select("page_id", "url", "fetched_at", blocked, "interval.*")


def url_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.array_join(_host_labels(url), ".")


def url_section(url: Column) -> Column:
    """Return the first path segment of a URL, or null if it has none."""
    return F.get(_path_segments(url), 0)


def _host_labels(url: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.regexp_extract(url, _URL, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Return a URL's host-suffix and path-prefix patterns, up to the maximum depths in any list."""
    host_lengths = F.sequence(
        F.lit(1), F.least(F.size(labels), F.lit(max(max_labels, 1)))
    )
    path_depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))

    def build_host_patterns(length: Column) -> Column:
        host = F.slice(labels, -length, length)
        return F.transform(
            path_depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
        )

    return F.flatten(F.transform(host_lengths, build_host_patterns))
