"""Strict parsing of raw JSON lines with built-in functions.

``from_json`` alone is too permissive to validate a feed: it ignores content after the first
value, and it parses the number ``5`` and the string ``"5"`` to the same string. Two rewrites of
the line fix both problems with a single parse:

* A marker is inserted after the opening quote of every string, including field names. A value then
  read as text is called a *literal*: its first character identifies its JSON type.
* The line is wrapped in an array, followed by a sentinel object with an unmarked field that no
  input can forge. The line is exactly one value if the sentinel is the second and last element.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

# By default the parser rejects strings over 20 million characters, which a long history can exceed.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}

_STRING_MARKER = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_blank(line: Column) -> Column:
    """Return whether the line is null or contains only ASCII whitespace."""
    return line.isNull() | line.rlike(r"\A\s*+\z")


def parse_line(line: Column, names: Iterable[str] | None = None) -> Column:
    """Parse a line for :func:`get_single_object`, keeping top-level fields ``names``, or all."""
    if names is None:
        item_schema = "map<string, string>"
    else:
        item_schema = (
            "struct<"
            + "".join(f"`{_STRING_MARKER}{name}`: string, " for name in names)
            + "end: string>"
        )
    marked = F.regexp_replace(line, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(',{"end":1}]}'))
    return F.from_json(wrapped, f"items array<{item_schema}>, error string", _OPTIONS)


def get_single_object(parsed: Column) -> Column:
    """Return the fields of a parsed line, or null unless it is exactly one complete JSON object."""
    items = parsed["items"]
    is_single_value = (F.size(items) == 2) & F.get(items, 1)["end"].isNotNull()
    return F.when(parsed["error"].isNull() & is_single_value, F.get(items, 0))


def field_literal(json_object: Column, name: str) -> Column:
    """Return the last literal of a field passed to :func:`parse_line`; null if absent or null."""
    return json_object[_STRING_MARKER + name]


def field_literals(json_object: Column) -> Column:
    """Return the last ``(field, literal)`` pair per key of an object parsed without ``names``."""
    reversed_keys = F.reverse(F.map_keys(json_object))
    last_entries = F.filter(
        F.reverse(F.map_entries(json_object)),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    return F.transform(
        last_entries,
        lambda entry: F.struct(
            _strip_marker(entry["key"]).alias("field"), entry["value"].alias("literal")
        ),
    )


def literal_type(literal: Column) -> Column:
    """Return a literal's JSON type. A number without a fraction or exponent is an ``integer``."""
    return (
        F.when(literal.isNull(), "null")
        .when(literal.startswith(_STRING_MARKER), "string")
        .when(literal.startswith("{"), "object")
        .when(literal.startswith("["), "array")
        .when(literal.isin("true", "false"), "boolean")
        .when(literal.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("double")
    )


def literal_value(literal: Column, data_type: DataType) -> Column:
    """Cast a literal to ``data_type``, returning null if its JSON type is incompatible."""
    if data_type == StringType():
        return F.when(literal.startswith(_STRING_MARKER), _strip_marker(literal))
    if data_type == LongType():
        return literal.try_cast("long")
    if data_type == DoubleType():
        # The parser returns a number that overflows a double as a quoted infinity.
        return F.btrim(literal, F.lit('"')).try_cast("double")
    raise TypeError(f"JSON fields of type {data_type.simpleString()} are not supported")


def _strip_marker(literal: Column) -> Column:
    return F.substr(literal, F.lit(len(_STRING_MARKER) + 1))
