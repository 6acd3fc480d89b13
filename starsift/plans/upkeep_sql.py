"""The loading, checking and updating of tables as DuckDB SQL."""

from starsift.plans.common_sql import CHECKIN_EVENTS, parse_timestamp
from starsift.sources.schemas import BUSINESS, CHECKIN, ENTITIES, REVIEW, USER, Entity

# For each column type: its DuckDB name and the JSON types that fit it.
_COMPATIBLE_JSON_TYPES = {
    "string": ("VARCHAR", "'VARCHAR'"),
    "double": ("DOUBLE", "'DOUBLE', 'BIGINT', 'UBIGINT'"),
    "bigint": ("BIGINT", "'BIGINT', 'UBIGINT'"),
}

# The last value of each top-level field of every line that is one JSON object.
_LINE_FIELDS = """
SELECT line_id, entity, field.key AS field, field.type AS type, field.value ->> '$' AS text
FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, '{}') AS object FROM delivery_lines),
    json_each(object) field
QUALIFY field.id = max(field.id) OVER (PARTITION BY line_id, field.key)
"""


def parsed_lines(entity: Entity) -> str:
    """An entity's lines with their status and typed columns."""
    values, misfits = [], []
    for column in entity.schema:
        sql_type, json_types = _COMPATIBLE_JSON_TYPES[column.dataType.simpleString()]
        value = f"if(type IN ({json_types}), try_cast(text AS {sql_type}), NULL)"
        values.append(
            f"any_value({value}) FILTER (field = '{column.name}') AS {column.name}"
        )
        misfits.append(
            f"field = '{column.name}' AND type <> 'NULL' AND {value} IS NULL"
        )
    return rf"""
    SELECT * EXCLUDE (misfit), CASE
        WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\v\f\r]*') THEN 'blank'
        WHEN try(json_type(line)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN misfit THEN 'wrong_type' ELSE 'accepted' END AS status
    FROM delivery_lines LEFT JOIN (
        SELECT line_id, bool_or({" OR ".join(misfits)}) AS misfit, {", ".join(values)}
        FROM ({_LINE_FIELDS}) GROUP BY line_id
    ) USING (line_id)
    WHERE entity = '{entity.name}'
    """


def upsert_query(entity: Entity) -> str:
    """An entity's table after the newest accepted record of each key has replaced its rows."""
    columns = ", ".join(entity.columns)
    key = entity.key
    return f"""
    WITH changes AS (
        FROM ({parsed_lines(entity)}) WHERE status = 'accepted' AND {key} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY exported_at DESC, line_id DESC) = 1
    )
    SELECT {columns}, 'kept' AS action, NULL::BIGINT AS line_id
    FROM {entity.table} ANTI JOIN changes USING ({key})
    UNION ALL
    SELECT {columns},
        if({key} IN (SELECT {key} FROM {entity.table}), 'updated', 'inserted'), line_id
    FROM changes
    """


def _line_status_query(entity: Entity) -> str:
    filled = " + ".join(f"({column} IS NOT NULL)::BIGINT" for column in entity.columns)
    return f"""
    SELECT line_id, entity, status, if(status = 'accepted', {entity.key}, NULL) AS record_id,
        if(status = 'accepted', {filled}, NULL) AS filled_fields
    FROM ({parsed_lines(entity)})
    """


JSON_SOURCE = f"""
{" UNION ALL ".join(map(_line_status_query, ENTITIES))}
UNION ALL
SELECT line_id, entity, 'unknown_entity', NULL, NULL FROM delivery_lines
WHERE entity NOT IN {tuple(entity.name for entity in ENTITIES)}
"""

JSON_FIELD_TYPES = f"""
SELECT entity, field,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
        ELSE lower(type) END AS json_type,
    count(*) AS line_count, min(line_id) AS first_line_id,
    {" OR ".join(f"entity = '{e.name}' AND field IN {tuple(e.columns)}" for e in ENTITIES)}
        AS declared
FROM ({_LINE_FIELDS}) GROUP BY ALL
"""

CSV_ROUND_TRIP = """
SELECT nullif(business_id, '') AS business_id, nullif(name, '') AS name, nullif(city, '') AS city,
    stars, review_count, is_open
FROM businesses
"""


def _validation_query(entity: Entity, **conditions: str) -> str:
    conditions["null_key"] = f"{entity.key} IS NULL"
    conditions["any_null"] = " OR ".join(
        f"{column} IS NULL" for column in entity.columns
    )
    counts = {
        name: f"count(CASE WHEN {test} THEN 1 END)" for name, test in conditions.items()
    }
    counts["repeated_row"] = f"count(*) - count(DISTINCT ({', '.join(entity.columns)}))"
    counts["repeated_key"] = f"count({entity.key}) - count(DISTINCT {entity.key})"
    return " UNION ALL ".join(f"""
        SELECT '{entity.table}' AS table_name, '{name}' AS check_name, {count} AS failed,
            count(*) AS total
        FROM {entity.table}
        """ for name, count in counts.items())


def _orphan_key_condition(parent: Entity) -> str:
    known = f"SELECT {parent.key} FROM {parent.table} WHERE {parent.key} IS NOT NULL"
    return f"{parent.key} IS NOT NULL AND {parent.key} NOT IN ({known})"


def _invalid_timestamp_condition(text: str) -> str:
    return f"{text} IS NOT NULL AND {parse_timestamp(text)} IS NULL"


INPUT_VALIDATION = " UNION ALL ".join(
    [
        _validation_query(BUSINESS, stars_range="stars NOT BETWEEN 1 AND 5"),
        _validation_query(
            CHECKIN,
            unknown_business=_orphan_key_condition(BUSINESS),
            invalid_time=f"""len([
                e FOR e IN string_split(date, ',') IF trim(e, ' ') <> '' AND {_invalid_timestamp_condition("e")}
            ]) > 0""",
        ),
        _validation_query(
            REVIEW,
            unknown_business=_orphan_key_condition(BUSINESS),
            unknown_user=_orphan_key_condition(USER),
            stars_range="stars NOT BETWEEN 1 AND 5",
            invalid_time=_invalid_timestamp_condition("date"),
        ),
        _validation_query(
            USER,
            stars_range="average_stars NOT BETWEEN 1 AND 5",
            invalid_time=_invalid_timestamp_condition("member_since"),
        ),
    ]
)

STORED_TOTALS_CHECK = " UNION ALL ".join(f"""
    SELECT '{entity.name}' AS kind, {entity.key} AS id, review_count AS stored_count,
        coalesce(n, 0) AS actual_count, review_count - coalesce(n, 0) AS count_gap,
        {stars} AS stored_stars, mean AS actual_stars
    FROM {entity.table}
    FULL JOIN (SELECT {entity.key}, count(*) AS n, avg(stars) AS mean FROM reviews GROUP BY ALL)
        USING ({entity.key})
    WHERE id IS NOT NULL
    """ for entity, stars in ((BUSINESS, "stars"), (USER, "average_stars")))

CHECKIN_EVENT_TABLE = CHECKIN_EVENTS

CHECKIN_HISTORY_MERGE = f"""
WITH histories AS (
    SELECT business_id, date, true AS stored FROM checkins
    UNION ALL
    SELECT business_id, date, false FROM ({parsed_lines(CHECKIN)}) WHERE status = 'accepted'
),
times AS (
    SELECT business_id, {parse_timestamp("entry")} AS moment, bool_or(stored) AS was_stored
    FROM (SELECT *, unnest(string_split(date, ',')) AS entry FROM histories)
    WHERE business_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL
)
SELECT business_id, string_agg(strftime(moment, '%Y-%m-%d %H:%M:%S'), ', ' ORDER BY moment) AS date,
    count(*) AS entries, count(*) FILTER (NOT was_stored) AS added
FROM times GROUP BY business_id
"""

BUSINESS_UPSERT = upsert_query(BUSINESS)

REVIEW_UPSERT = f"""
SELECT * EXCLUDE (action, line_id),
    coalesce(strftime({parse_timestamp("date")}, '%Y-%m'), 'unknown') AS review_month, action, line_id
FROM ({upsert_query(REVIEW)})
"""

CITY_REPORT_REFRESH = f"""
SELECT city, count(*) FILTER (NOT merged) AS count_before, count(*) FILTER (merged) AS count_after,
    coalesce(sum(review_count) FILTER (NOT merged), 0)::BIGINT AS reviews_before,
    coalesce(sum(review_count) FILTER (merged), 0)::BIGINT AS reviews_after
FROM (
    SELECT city, review_count, false AS merged FROM businesses
    UNION ALL
    SELECT city, review_count, true FROM ({BUSINESS_UPSERT})
)
GROUP BY city
"""
