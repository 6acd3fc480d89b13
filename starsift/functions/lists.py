"""Column expressions for lists stored as comma-separated strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(column: Column) -> Column:
    """Split on commas, preserving whitespace and empty fields."""
    return F.split(column, ",")


def field_count(column: Column, empty_markers: Sequence[str] = ()) -> Column:
    """Count the fields, ignoring trailing empty ones.

    ``a,,b`` has 3, ``a,b,`` has 2 and ``,`` has 0. Fields are not trimmed or validated, so the
    empty string and a placeholder such as ``None`` have 1 unless they are in ``empty_markers``.
    """
    trimmed = F.rtrim(column, F.lit(","))
    comma_count = F.octet_length(trimmed) - F.octet_length(
        F.replace(trimmed, F.lit(","))
    )
    count = F.when(column == "", 1).when(trimmed == "", 0).otherwise(comma_count + 1)
    if empty_markers:
        count = F.when(column.isin(*empty_markers), 0).otherwise(count)
    return count.cast("long")
