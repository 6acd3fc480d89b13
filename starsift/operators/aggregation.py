"""Global aggregations with a fixed set of output rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import Record, records


def aggregate_rows(df: DataFrame, rows: Iterable[Record]) -> DataFrame:
    """Return one row per record of literals and aggregate expressions, in a single pass.

    Unlike ``groupBy``, this returns a row even when no input rows contribute to it.
    """
    return df.agg(records(rows).alias("rows")).select(F.inline("rows"))
