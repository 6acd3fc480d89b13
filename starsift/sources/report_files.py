"""Output folder, schema and sort order for each of the nine CSV reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import parse_sort_keys
from starsift.sources import filesystem
from starsift.sources.csv_files import read_csv, write_csv

_SUCCESS_MARKER = "_SUCCESS"
# Name prefixes of the files that a complete or partial write leaves in a report's folder.
_MANAGED_FILE_PREFIXES = ("part-", _SUCCESS_MARKER, "_temporary", ".draft-")


@dataclass(frozen=True)
class Report:
    """A report's folder name, schema and sort keys (``-`` for descending, nulls last)."""

    name: str
    schema: str
    order: tuple[str, ...] = ()

    def path(self, report_dir: str) -> str:
        return filesystem.join(report_dir, self.name)

    def sorted(self, df: DataFrame) -> DataFrame:
        if not self.order:
            return df
        # Salt the sort key with the partition ID so a long run of ties can be split across tasks.
        salted_df = df.withColumn("_origin", F.spark_partition_id())
        return salted_df.orderBy(*parse_sort_keys(*self.order), "_origin").drop(
            "_origin"
        )

    def write(self, df: DataFrame, report_dir: str, single_file: bool = False) -> None:
        """Write the report, which must not already exist, as part files ordered by name.

        Output is staged and renamed once complete, so an interrupted write leaves no partial
        report. ``single_file`` sends all rows through one task and suits small reports.
        """
        spark = df.sparkSession
        filesystem.require_not_exists(spark, self.path(report_dir))
        if single_file:
            df = df.repartition(1)
            df = (
                df.sortWithinPartitions(*parse_sort_keys(*self.order))
                if self.order
                else df
            )
        else:
            df = self.sorted(df)
        path = self.path(report_dir)
        with filesystem.draft_in(spark, report_dir) as staging_path:
            write_csv(df, staging_path, mark_success=False)
            manifest = _build_part_manifest(spark, staging_path)
            filesystem.publish(spark, staging_path, path)
        # Object stores rename a folder file by file, so the marker must be written afterwards.
        filesystem.write_text_atomically(
            spark, filesystem.join(path, _SUCCESS_MARKER), manifest
        )

    def clear_partial(self, spark: SparkSession, report_dir: str) -> None:
        """Archive the output of an interrupted write. Raise if the folder has unrelated files."""
        path = self.path(report_dir)
        if not all(
            name.startswith(_MANAGED_FILE_PREFIXES)
            for name in filesystem.list_names(spark, path)
        ):
            raise FileExistsError(f"{path} holds something other than a report")
        filesystem.archive_existing(spark, path, report_dir)

    def read(self, spark: SparkSession, report_dir: str) -> DataFrame:
        """Read the report's rows as written, in no guaranteed order."""
        return read_csv(
            spark, self.path(report_dir), self.schema, keep_empty_strings=True
        )

    def is_complete(self, spark: SparkSession, report_dir: str) -> bool:
        """Return whether the success marker exists and its manifest matches the part files."""
        marker_path = filesystem.join(self.path(report_dir), _SUCCESS_MARKER)
        if not filesystem.exists(spark, marker_path):
            return False
        manifest = filesystem.read_text(spark, marker_path)
        return bool(manifest) and manifest == _build_part_manifest(
            spark, self.path(report_dir)
        )


def _build_part_manifest(spark: SparkSession, folder: str) -> str:
    """Return the name and size of each part file, one per line."""
    files = sorted(filesystem.sizes(spark, folder).items())
    return "".join(
        f"{name} {size}\n" for name, size in files if name.startswith("part-")
    )


BUSINESS_RANKING = Report(
    "businessByReviews",
    "name string, city string, stars double, review_count bigint",
    ("-stars", "-review_count", "name", "city"),
)
BUSINESS_BY_CITY = Report(
    "businessByCity", "city string, count bigint", ("-count", "city")
)
BUSINESS_BY_STATUS = Report("businessByIsOpen", "is_open bigint, count bigint")
BUSINESS_CHECKINS = Report(
    "businessCheckins",
    "name string, city string, is_open bigint, review_count bigint, stars double, "
    "checkin_count bigint",
    ("-checkin_count", "name", "city", "is_open", "review_count", "stars"),
)
POSITIVE_WORDS = Report("topReviews", "word string, count bigint", ("-count", "word"))
NEGATIVE_WORDS = Report("worstReviews", "word string, count bigint", ("-count", "word"))
USER_DETAILS = Report(
    "userDetails",
    "user_id string, review_count bigint, average_stars double, member_for bigint, friends bigint",
)
TRENDING = Report(
    "trendingBusiness",
    "business_id string, name string, city string, positive_reviews bigint, checkins bigint",
    ("-checkins", "-positive_reviews", "business_id", "name", "city"),
)
CHECKIN_PEAKS = Report(
    "checkinStats",
    "business_id string, city string, year bigint, month bigint, day bigint, hour bigint",
)

REPORTS = (
    BUSINESS_RANKING,
    BUSINESS_BY_CITY,
    BUSINESS_BY_STATUS,
    BUSINESS_CHECKINS,
    POSITIVE_WORDS,
    NEGATIVE_WORDS,
    USER_DETAILS,
    TRENDING,
    CHECKIN_PEAKS,
)
