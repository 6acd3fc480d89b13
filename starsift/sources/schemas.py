"""Schemas of the input tables. All columns are nullable, and keys may have duplicates."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A record type from the review site: its name in deliveries, table name and schema."""

    name: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


BUSINESS = Entity(
    "business",
    "businesses",
    _schema(
        business_id=StringType(),
        name=StringType(),
        city=StringType(),
        stars=DoubleType(),
        review_count=LongType(),
        is_open=LongType(),
    ),
)
CHECKIN = Entity(
    "checkin", "checkins", _schema(business_id=StringType(), date=StringType())
)
REVIEW = Entity(
    "review",
    "reviews",
    _schema(
        review_id=StringType(),
        user_id=StringType(),
        business_id=StringType(),
        stars=DoubleType(),
        date=StringType(),
        text=StringType(),
    ),
)
USER = Entity(
    "user",
    "user_profiles",
    _schema(
        user_id=StringType(),
        review_count=LongType(),
        average_stars=DoubleType(),
        member_since=StringType(),
        friends=StringType(),
    ),
)
ENTITIES = (BUSINESS, CHECKIN, REVIEW, USER)

DELIVERY_LINES = _schema(
    line_id=LongType(),
    entity=StringType(),
    file_name=StringType(),
    exported_at=TimestampNTZType(),
    line=StringType(),
)
STOP_WORDS = _schema(word=StringType())
