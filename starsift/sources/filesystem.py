"""File operations on any filesystem available through the session's Hadoop configuration.

Only temporary folders created by this run are ever deleted. Anything else that must be replaced is
archived in a ``_replaced`` folder, where its owner's retention policy applies.
"""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_TEMP_PREFIX = "temporary-"
_owned_temp_folders: set[str] = set()


def join(folder: str, *segments: str) -> str:
    """Join path segments with ``/``, keeping any URI scheme."""
    return posixpath.join(str(folder), *segments)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_not_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries; empty if the folder does not exist."""
    return sorted(sizes(spark, folder))


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry's name to its size in bytes; empty if the folder does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The path must not already exist."""
    staging_path = join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, path)


def publish(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a completed file or folder to its final path, which must not already exist."""
    require_not_exists(spark, path)
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(_resolve(spark, source_path)[1], hadoop_path):
        raise OSError(f"could not publish {path}")


def archive_existing(spark: SparkSession, path: str, parent: str) -> None:
    """Move ``path``, if it exists, under ``_replaced`` in ``parent``, where readers skip it."""
    if exists(spark, path):
        archive_folder = join(parent, "_replaced", uuid.uuid4().hex)
        fs, hadoop_path = _resolve(spark, archive_folder)
        fs.mkdirs(hadoop_path)
        publish(spark, path, join(archive_folder, posixpath.basename(path)))


@contextlib.contextmanager
def draft_in(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleting any unpublished output on exit."""
    folder = create_temp_folder(spark, parent)
    try:
        yield join(folder, "draft")
    finally:
        remove_owned_temp_path(spark, folder)


def list_orphaned_temp_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the temporary folders that other runs have left under ``parent``."""
    names = [
        name for name in list_names(spark, parent) if name.startswith(_TEMP_PREFIX)
    ]
    return [
        path
        for name in names
        if (path := join(parent, name)) not in _owned_temp_folders
    ]


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = join(parent, _TEMP_PREFIX + uuid.uuid4().hex)
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _owned_temp_folders.add(path)
    return path


def remove_owned_temp_path(spark: SparkSession, path: str) -> None:
    """Delete one of this run's temporary folders or a direct child. Raise for any other path."""
    if not _owned_temp_folders & {path, posixpath.dirname(path)}:
        raise PermissionError(f"{path} was not made by this run")
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
