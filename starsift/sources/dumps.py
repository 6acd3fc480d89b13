"""Load an entity's JSON Lines dump in one pass, collecting line and field counts."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starsift.functions.strict_json import UNLIMITED_STRING_OPTIONS
from starsift.sources import filesystem
from starsift.sources.schemas import Entity
from starsift.sources.scratch import materialize
from starsift.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_BROKEN, _FILLED = "_broken_line", "_filled"


class MissingFieldsError(ValueError):
    """Raised when a non-empty dump has no value for a required field."""


@dataclass(frozen=True)
class Dump:
    """A parsed dump, one ``stored`` row per line. ``fields`` and ``present`` are keyed by column."""

    entity: Entity
    stored: DataFrame
    line_count: int
    broken_count: int
    fields: Mapping[str, str]
    present: Mapping[str, int]

    @property
    def records(self) -> DataFrame:
        """The records that match the schema."""
        return self.stored.filter(F.isnull(_BROKEN)).drop(_BROKEN)

    @property
    def broken(self) -> DataFrame:
        """The raw text of each corrupt record, in a ``line`` column."""
        return self.stored.select(F.col(_BROKEN).alias("line")).dropna()

    def missing_columns(self) -> list[str]:
        """Return the columns that are null in every record, or an empty list for an empty dump."""
        return [
            column
            for column, count in self.present.items()
            if self.line_count and not count
        ]

    def quarantine(self, output_dir: str) -> None:
        """Write any corrupt records to ``_quarantine`` under the job's output folder."""
        if self.broken_count:
            path = filesystem.join(output_dir, "_quarantine", self.entity.name)
            VersionedTable(self.broken.sparkSession, path).replace(self.broken)
            log.warning(
                "%d of %d lines are broken: %s",
                self.broken_count,
                self.line_count,
                path,
            )


def load_dump(
    spark: SparkSession,
    path: str,
    entity: Entity,
    field_names: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Dump:
    """Parse an entity's ``columns`` (all by default) with no length limit, ignoring other fields.

    ``field_names`` maps a column to its JSON field where the dump uses a different name.
    ``condense`` may replace large columns with derived values before the rows are materialized; it
    must preserve every row and pass through any columns it does not recognize.
    """
    fields = {
        name: (field_names or {}).get(name, name) for name in columns or entity.columns
    }
    schema_fields = [
        StructField(field, entity.schema[name].dataType)
        for name, field in fields.items()
    ]
    reader = spark.read.options(
        **UNLIMITED_STRING_OPTIONS, columnNameOfCorruptRecord=_BROKEN
    )
    parsed_df = reader.schema(
        StructType(schema_fields).add(_BROKEN, StringType())
    ).json(str(path))

    is_valid = F.isnull(_BROKEN)
    non_null_flags = F.struct(
        *[(is_valid & F.isnotnull(name)).alias(name) for name in fields]
    )
    condensed_df = condense(
        parsed_df.toDF(*fields, _BROKEN).withColumn(_FILLED, non_null_flags)
    )
    # Collect metrics in the write tasks, where Spark counts them only once even if a task reruns.
    observation = Observation()
    observed_df = condensed_df.observe(
        observation,
        F.count("*").alias("_lines"),
        F.count(_BROKEN).alias(_BROKEN),
        *[F.count_if(F.col(_FILLED)[name]).alias(name) for name in fields],
    )
    stored_df = materialize(observed_df.drop(_FILLED))
    metrics = observation.get
    non_null_counts = {name: metrics[name] for name in fields}
    return Dump(
        entity, stored_df, metrics["_lines"], metrics[_BROKEN], fields, non_null_counts
    )


def require_fields(dumps: Iterable[Dump]) -> None:
    """Raise if a dump is missing a field entirely, which would otherwise be read as all null."""
    errors = [
        f"no {dump.entity.name} record has the field '{dump.fields[column]}'; if it has another"
        f" name, give that in field_names or as --field {column} NAME"
        for dump in dumps
        for column in dump.missing_columns()
    ]
    if errors:
        raise MissingFieldsError("\n".join(errors))
