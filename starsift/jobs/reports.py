"""Resumable job that builds nine CSV reports from the four entities."""

import functools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.analytics import reports, trending, words
from starsift.concurrency import map_concurrently, once
from starsift.functions.columns import to_aliased_columns
from starsift.sources import filesystem, report_files, schemas
from starsift.sources.dumps import Dump, load_dump, require_fields
from starsift.sources.literals import literal_frame
from starsift.sources.report_files import REPORTS, Report
from starsift.sources.scratch import materialize, release
from starsift.sources.tables import read_stop_words
from starsift.sources.versioned import VersionedFolder

_REVIEW_COLUMNS = ("review_id", "business_id", "stars", "date", "text")

# The entities that each report depends on.
_SOURCES = {
    report_files.BUSINESS_RANKING: {"business"},
    report_files.BUSINESS_BY_CITY: {"business"},
    report_files.BUSINESS_BY_STATUS: {"business"},
    report_files.BUSINESS_CHECKINS: {"business", "checkin"},
    report_files.POSITIVE_WORDS: {"review"},
    report_files.NEGATIVE_WORDS: {"review"},
    report_files.USER_DETAILS: {"user"},
    report_files.TRENDING: {"business", "checkin", "review"},
    report_files.CHECKIN_PEAKS: {"business", "checkin"},
}


@dataclass(frozen=True)
class ReportInputs:
    """Input tables for the reports. A table may be ``None`` if no pending report needs it."""

    businesses: DataFrame | None
    checkins: DataFrame | None
    reviews: DataFrame | None
    user_profiles: DataFrame | None
    stop_words: DataFrame


def run_report_job(
    spark: SparkSession,
    paths: Mapping[str, str],
    report_dir: str,
    as_of: date | None = None,
    stop_words: DataFrame | None = None,
    field_names: Mapping[str, str] | None = None,
    single_file: bool = False,
    resume: bool = False,
    only: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Read the JSON lines at ``paths`` and pass them to :func:`write_reports`.

    ``paths`` has the keys ``business``, ``checkin``, ``review`` and ``user``. ``stop_words``
    defaults to Spark's English list; ``field_names`` maps columns to differently named fields.

    Only the dumps needed by pending reports are read. A dump that is missing a required field
    fails validation, and malformed lines are written to ``_quarantine``.
    """

    def load_entity(entity: schemas.Entity) -> Dump:
        columns = _REVIEW_COLUMNS if entity is schemas.REVIEW else entity.columns
        return load_dump(spark, paths[entity.name], entity, field_names, columns)

    pending = _get_pending_reports(spark, report_dir, only, resume)
    if not resume:
        _prepare_report_dir(spark, report_dir, pending, resume)
    required_sources = {name for report in pending for name in _SOURCES[report]}
    entities = [
        entity for entity in schemas.ENTITIES if entity.name in required_sources
    ]
    dumps = map_concurrently(spark, load_entity, entities)
    require_fields(dumps)
    if resume:
        # Validate first, so that a rejected resume leaves the quarantine unchanged.
        _prepare_report_dir(spark, report_dir, pending, resume)
        as_of = _pin_as_of_date(spark, report_dir, as_of, resume)
    # Quarantine before writing the reports, since a dump is not read again once they are complete.
    for dump in dumps:
        dump.quarantine(report_dir)

    records = {dump.entity.name: dump.records for dump in dumps}
    stop_words = read_stop_words(spark) if stop_words is None else stop_words
    inputs = ReportInputs(
        *(records.get(entity.name) for entity in schemas.ENTITIES), stop_words
    )
    summary = write_reports(inputs, report_dir, as_of, single_file, resume, only)
    release(*(dump.stored for dump in dumps))
    return summary


def write_reports(
    inputs: ReportInputs,
    report_dir: str,
    as_of: date | None = None,
    single_file: bool = False,
    resume: bool = False,
    only: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Write the reports concurrently and return a ``(report, action, row_count)`` summary.

    Fails fast if a report already exists. With ``resume``, complete reports are ``kept`` and
    partial or missing ones are ``written``, using the original run's as-of date. Partial output
    from the interrupted run is archived in ``_replaced``.

    The reports are written eagerly; row counts are computed lazily by reading them back.
    """
    spark = inputs.stop_words.sparkSession
    pending = _get_pending_reports(spark, report_dir, only, resume)
    _prepare_report_dir(spark, report_dir, pending, resume)
    builders = _get_report_builders(
        inputs, _pin_as_of_date(spark, report_dir, as_of, resume)
    )

    def write_and_summarize(report: Report) -> DataFrame:
        if report in pending:
            report.write(builders[report](), report_dir, single_file)
        action = "written" if report in pending else "kept"
        summary = {"report": report.name, "action": action, "row_count": F.count("*")}
        return report.read(spark, report_dir).agg(*to_aliased_columns(summary))

    empty_summary = literal_frame(
        spark, [], "report string, action string, row_count long"
    )
    return functools.reduce(
        DataFrame.union,
        map_concurrently(spark, write_and_summarize, only),
        empty_summary,
    )


def _get_pending_reports(
    spark: SparkSession, report_dir: str, only: Sequence[Report], resume: bool
) -> list[Report]:
    return [
        report
        for report in only
        if not (resume and report.is_complete(spark, report_dir))
    ]


def _prepare_report_dir(
    spark: SparkSession, report_dir: str, pending: Sequence[Report], resume: bool
) -> None:
    """Archive partial output if resuming, then fail if any pending report already exists."""
    if resume:
        for report in pending:
            report.clear_partial(spark, report_dir)
        for staging_dir in filesystem.list_orphaned_temp_folders(spark, report_dir):
            filesystem.archive_existing(spark, staging_dir, report_dir)
    for report in pending:
        filesystem.require_not_exists(spark, report.path(report_dir))


def _pin_as_of_date(
    spark: SparkSession, report_dir: str, as_of: date | None, resume: bool
) -> date:
    """Persist and return the run's as-of date, so that a resumed run cannot mix two dates."""
    runs = VersionedFolder(spark, filesystem.join(report_dir, "_runs"))
    if resume and runs.exists():
        pinned_date = date.fromisoformat(runs.manifest()["as_of"])
        if as_of not in (None, pinned_date):
            raise ValueError(
                f"the reports in {report_dir} are as of {pinned_date}, not {as_of}"
            )
        return pinned_date
    as_of = as_of or date.today()
    runs.publish(runs.version + 1, [], as_of=as_of.isoformat())
    return as_of


def _get_report_builders(
    inputs: ReportInputs, as_of: date
) -> dict[Report, Callable[[], DataFrame]]:
    """Return a builder function per report. Word counts are computed once for both word reports."""
    businesses = inputs.businesses
    checkins = inputs.checkins

    @once
    def get_top_words() -> DataFrame:
        counts = words.word_counts(inputs.reviews, inputs.stop_words)
        return materialize(words.leading_words(counts, reports.REPORTED_WORDS))

    def build_word_report(polarity: str) -> DataFrame:
        return (
            get_top_words()
            .filter(F.col("polarity") == polarity)
            .select("word", "count")
        )

    return {
        report_files.BUSINESS_RANKING: lambda: reports.business_ranking(businesses),
        report_files.BUSINESS_BY_CITY: lambda: reports.business_by_city(businesses),
        report_files.BUSINESS_BY_STATUS: lambda: reports.business_by_status(businesses),
        report_files.BUSINESS_CHECKINS: lambda: reports.business_checkins(
            businesses, checkins
        ),
        report_files.POSITIVE_WORDS: lambda: build_word_report("positive"),
        report_files.NEGATIVE_WORDS: lambda: build_word_report("negative"),
        report_files.USER_DETAILS: lambda: reports.user_details(
            inputs.user_profiles, as_of
        ),
        report_files.TRENDING: lambda: trending.trending_businesses(
            businesses, checkins, inputs.reviews, as_of
        ),
        report_files.CHECKIN_PEAKS: lambda: reports.checkin_peaks(businesses, checkins),
    }
