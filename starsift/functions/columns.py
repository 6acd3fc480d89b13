"""Small helpers for building sort orders and projections."""

import functools
import operator
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps column names to expressions or literals.
Record = Mapping[str, object]


def parse_sort_keys(*keys: str) -> list[Column]:
    """Build sort keys from column names. A leading ``-`` means descending; nulls sort last."""
    return [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in keys
    ]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return functools.reduce(operator.and_, map(F.isnotnull, columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return functools.reduce(operator.or_, conditions)


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not recompute it.

    Spark pushes a filter through a projection by inlining the projected expression into the
    filter. It cannot push it through a generator, and this one emits exactly one row per input row.
    """
    return F.explode(F.array(expression))


def to_aliased_columns(record: Record) -> list[Column]:
    """Convert the record's expressions and literals to columns aliased by their keys."""
    return [F.lit(value).alias(name) for name, value in record.items()]


def records(rows: Iterable[Record]) -> Column:
    """Build an array with one struct per record."""
    return F.array(*[F.struct(*to_aliased_columns(row)) for row in rows])


def explode_records(rows: Iterable[Record]) -> Column:
    """Explode each input row into one row per record."""
    return F.inline(records(rows))


def sum_or_zero(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
