"""Versioned models and Parquet tables with atomic commits, so partial writes are never visible.

New data is always written to a new folder. It becomes current when a small numbered manifest that
references it is published::

    <path>/_versions/0000000002.json
    <path>/data/write=<id>/[<column>=<value>/]part-*.parquet

Nothing is modified or deleted in place, so active readers keep the snapshot they started with until
its folders are archived. Each path supports only one writer at a time.
"""

import bisect
import collections
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import filesystem
from starsift.sources.literals import literal_frame
from starsift.sources.sizing import cluster_by

MAX_FOLDERS = 32


class VersionedFolder:
    """A versioned path whose contents are the data folders listed in its latest manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    @property
    def version(self) -> int:
        """The current version number, starting at 1, or 0 if nothing has been published."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        return bisect.bisect(
            range(1, upper_bound),
            False,
            upper_bound // 2,
            key=lambda v: not self.exists(v),
        )

    def exists(self, version: int = 1) -> bool:
        return filesystem.exists(self.spark, self._manifest_path(version))

    def manifest(self, version: int | None = None) -> dict:
        """Read the manifest for ``version``, defaulting to the current version."""
        version = version or self.version
        if not version:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        return json.loads(
            filesystem.read_text(self.spark, self._manifest_path(version))
        )

    def location(self, *folders: str) -> str:
        """Return the full path of a data folder listed in a manifest."""
        return filesystem.join(self.path, "data", *folders)

    def save(self, write_fn: Callable[[str], None], **metadata) -> None:
        """Call ``write_fn`` with a new folder, then publish a version containing only that folder."""
        folder = _new_folder_name()
        write_fn(self.location(folder))
        self.publish(self.version + 1, [folder], **metadata)

    def publish(self, version: int, folders: list[str], **metadata) -> None:
        """Commit ``folders`` as ``version``. Fail if another writer has already committed it."""
        manifest = json.dumps(
            {"version": version, "folders": folders, **metadata}, indent=1
        )
        filesystem.write_text_atomically(
            self.spark, self._manifest_path(version), manifest
        )

    def superseded(self) -> list[str]:
        """List the data folders not referenced by the current version, for a retention policy."""
        referenced_folders = {
            folder.split("/")[0] for folder in self.manifest()["folders"]
        }
        data_folders = filesystem.list_names(self.spark, self.location())
        return [
            self.location(folder)
            for folder in data_folders
            if folder not in referenced_folders
        ]

    def _manifest_path(self, version: int) -> str:
        return filesystem.join(self.path, "_versions", f"{version:010d}.json")


class VersionedTable(VersionedFolder):
    """A versioned Parquet table, optionally partitioned by the ``partition_by`` column.

    Partition values must be simple non-null labels, such as years, months or dates. A write may
    specify a ``batch`` ID; it is skipped if the table has already committed that batch or a later
    one, which makes retries idempotent.

    Writes first shuffle by the partition column, or every task would write a file to every folder.
    A table with only a few partitions can skip that shuffle with ``gather=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        gather: bool = True,
    ):
        super().__init__(spark, path)
        self.partition_by = partition_by
        self.gather = gather

    def read(
        self, partitions: Iterable | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally pruned to ``partitions``."""
        manifest = self.manifest(version)
        folders = manifest["folders"]
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _partition_of(folder) in partition_values
            ]
        return self.read_folders(manifest, folders)

    def read_folders(self, manifest: dict, folders: list[str]) -> DataFrame:
        """Read a subset of the folders listed in a manifest."""
        schema = StructType.fromJson(manifest["schema"])
        if not folders:
            return literal_frame(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self.location())
        return reader.parquet(*map(self.location, folders)).select(*schema.fieldNames())

    def replace(self, df: DataFrame, batch: int | None = None, **metadata) -> None:
        """Overwrite the table with ``df``, recording ``metadata`` in the manifest."""
        self._write(df, batch, keeps=lambda folder: False, **metadata)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, batch, keeps=lambda folder: True)

    def compact(self, max_folders: int = MAX_FOLDERS) -> None:
        """Rewrite each partition that appends have fragmented across more than ``max_folders``."""
        folders = self.manifest()["folders"]
        if self.partition_by is None:
            if len(folders) > max_folders:
                self.replace(self.read())
            return
        folder_counts = collections.Counter(map(_partition_of, folders))
        fragmented = [
            partition
            for partition, count in folder_counts.items()
            if count > max_folders
        ]
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)

    def replace_partitions(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite ``partitions`` with ``df``; those with no rows in ``df`` become empty."""
        partition_values = {str(value) for value in partitions}
        self._write(
            df, None, keeps=lambda folder: _partition_of(folder) not in partition_values
        )

    def replace_folders(self, df: DataFrame, folders: list[str]) -> None:
        """Replace the given folders in the current manifest with ``df``."""
        self._write(df, None, keeps=lambda folder: folder not in folders)

    def retire_replaced(self) -> None:
        """Archive all folders outside the current version, which expires earlier versions.

        Afterwards, a plain Parquet read of the table's path returns the current rows.
        """
        for path in self.superseded():
            filesystem.archive_existing(self.spark, path, self.path)
        current_folders = set(self.manifest()["folders"])
        for data_folder in {folder.split("/")[0] for folder in current_folders}:
            for folder in set(self._partition_folders(data_folder)) - current_folders:
                filesystem.archive_existing(
                    self.spark, self.location(folder), self.path
                )

    def _write(
        self, df: DataFrame, batch: int | None, keeps: Callable[[str], bool], **metadata
    ) -> None:
        manifest = (
            self.manifest()
            if self.exists()
            else {"version": 0, "folders": [], "batch": None}
        )
        if (
            batch is not None
            and manifest["batch"] is not None
            and batch <= manifest["batch"]
        ):
            return
        self.publish(
            manifest["version"] + 1,
            [*filter(keeps, manifest["folders"]), *self._write_folders(df)],
            batch=manifest["batch"] if batch is None else batch,
            schema=df.schema.toNullable().jsonValue(),
            **metadata,
        )

    def _write_folders(self, df: DataFrame) -> list[str]:
        folder = _new_folder_name()
        if self.partition_by is None:
            df.write.parquet(self.location(folder))
            return [folder]
        output_df = cluster_by(df, self.partition_by) if self.gather else df
        output_df.write.partitionBy(self.partition_by).parquet(self.location(folder))
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> list[str]:
        names = filesystem.list_names(self.spark, self.location(folder))
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]


def _new_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


def _partition_of(folder: str) -> str:
    return folder.rpartition("=")[2]
