"""Merge-on-read tables whose upsert cost is proportional to the size of the micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.joins import lookup
from starsift.sources import filesystem
from starsift.sources.versioned import MAX_FOLDERS, VersionedTable

_BEFORE_FIRST_BATCH = -1


class KeyedTable:
    """A table upserted by ``key``: a batch's rows replace all earlier rows with the same key.

    Each batch is appended as a folder, and superseded rows are filtered out on read. Above
    ``max_folders``, the latest folders are compacted, extending back while their combined size is
    at least that of the preceding folder. The bulk of the table is therefore rewritten only once
    the accumulated changes match it in size.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, max_folders: int = MAX_FOLDERS
    ):
        self.table = VersionedTable(spark, path)
        self.key = key
        self.max_folders = max_folders

    def exists(self) -> bool:
        return self.table.exists()

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed the table with initial rows, unless it already exists."""
        self.upsert(initial_df, _BEFORE_FIRST_BATCH)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Replaying the same batch is a no-op."""
        self.table.append(
            batch_df.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id
        )
        manifest = self.table.manifest()
        if len(manifest["folders"]) > self.max_folders:
            to_compact = self._worth_merging(manifest["folders"])
            self.table.replace_folders(self._merged(manifest, to_compact), to_compact)

    def read(self) -> DataFrame:
        """Return the current rows for every key."""
        manifest = self.table.manifest()
        return self._merged(manifest, manifest["folders"]).drop("_batch")

    def _worth_merging(self, folders: list[str]) -> list[str]:
        paths = map(self.table.location, folders)
        sizes = [
            sum(filesystem.sizes(self.table.spark, path).values()) for path in paths
        ]
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _merged(self, manifest: dict, folders: list[str]) -> DataFrame:
        df = self.table.read_folders(manifest, folders)
        updates_df = self.table.read_folders(manifest, folders[1:])
        latest_batch_ids = updates_df.groupBy(self.key).agg(
            F.max("_batch").alias("_newest")
        )
        is_current = F.col("_batch") == F.coalesce("_newest", "_batch")
        return (
            lookup(df, latest_batch_ids, self.key, "left")
            .filter(is_current)
            .select(*df.columns)
        )


class TotalsTable(KeyedTable):
    """Running totals with one row per ``key``, combined across batches by ``agg_exprs``."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, agg_exprs: Sequence[Column]
    ):
        super().__init__(spark, path, key)
        self.totals = agg_exprs

    def _merged(self, manifest: dict, folders: list[str]) -> DataFrame:
        df = self.table.read_folders(manifest, folders)
        return df.groupBy(self.key).agg(*self.totals, F.max("_batch").alias("_batch"))
