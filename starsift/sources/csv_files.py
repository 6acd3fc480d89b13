"""Read and write RFC 4180-compatible CSV with headers, preserving special characters."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults would escape quotes with a backslash and trim whitespace around values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, mark_success: bool = True) -> None:
    """Write CSV files with headers to a new directory.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )
    writer.options(**_CSV_OPTIONS).mode("errorifexists").csv(str(path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_strings: bool = False,
) -> DataFrame:
    """Read a CSV directory, failing if a header or record does not match the schema.

    Empty strings are read as null, as in most CSV readers. Set
    ``keep_empty_strings`` to distinguish ``""`` from an empty field.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    if keep_empty_strings:
        # Use a null marker that appears in no file, so only unquoted empty fields are read as null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.schema(schema).csv(str(path))
