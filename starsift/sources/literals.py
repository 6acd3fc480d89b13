"""Build small DataFrames from Python values, such as bin edges or a list of hot keys."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
