"""DuckDB SQL fragments shared by several reference queries."""


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a date with an optional time as a timestamp, or NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        AND NOT starts_with(trim({text}, ' '), '0000')
        THEN try_cast(trim({text}, ' ') AS TIMESTAMP) END"""


def field_count(column: str) -> str:
    """Return SQL that counts comma-separated fields, ignoring trailing empty ones."""
    return f"""CASE WHEN {column} = '' THEN 1 WHEN rtrim({column}, ',') = '' THEN 0
        ELSE len(string_split(rtrim({column}, ','), ',')) END::BIGINT"""


CHECKIN_EVENTS = f"""
SELECT business_id, {parse_timestamp("entry")} AS checked_in_at
FROM (SELECT business_id, unnest(string_split(date, ',')) AS entry FROM checkins)
WHERE business_id IS NOT NULL AND checked_in_at IS NOT NULL
"""

DATED_REVIEWS = f"""
SELECT *, {parse_timestamp("date")} AS written_at FROM reviews WHERE written_at IS NOT NULL
"""

BUSINESS_CITIES = """
SELECT business_id, min(city) AS city FROM businesses WHERE city <> '' GROUP BY business_id
"""

REVIEW_BUCKETS = """
SELECT *, ('0x' || md5('42:' || coalesce(review_id, ''))[:8])::BIGINT % 100 AS lot FROM reviews
"""

TOKENS = "regexp_extract_all(lower(replace(text, 'İ', 'i ')), '[a-z0-9]{4,}')"

TEXTS_WITH_POLARITY = """
SELECT business_id, if(stars > 3, 'positive', 'negative') AS polarity, text
FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL
"""

WORDS = rf"""
SELECT business_id, polarity, lower(run) AS word
FROM (SELECT *, unnest(regexp_extract_all(text, '\w+')) AS run FROM ({TEXTS_WITH_POLARITY}))
WHERE lower(run) NOT IN (SELECT word FROM stop_words)
"""

WORD_COUNTS = rf"""
SELECT polarity, word, count(*) AS count
FROM (
    SELECT polarity, word FROM ({WORDS})
    UNION ALL
    SELECT polarity, '' FROM ({TEXTS_WITH_POLARITY}) WHERE text = '' OR regexp_matches(text, '^\W+\w')
)
GROUP BY polarity, word
"""


def histograms(values_sql: str) -> str:
    """Return SQL for Freedman-Diaconis histograms over a query of ``(feature, v)`` rows."""
    return f"""
    WITH vals AS ({values_sql}),
    stats AS (
        SELECT feature, count(*) AS n, min(v) AS low, max(v) AS high,
            quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
        FROM vals GROUP BY feature
    ),
    layout AS (
        SELECT *,
            least(50, CASE WHEN low = high THEN 1 WHEN iqr = 0 THEN floor(sqrt(n))
                ELSE ceil((high - low) / (2 * iqr * pow(n, -1 / 3))) END)::BIGINT AS k,
            (high - low) / k AS width
        FROM stats
    ),
    binned AS (
        SELECT feature, if(width = 0, 1, least(k, 1 + floor((v - low) / width + 1e-9))) AS bin,
            count(*) AS members
        FROM vals JOIN layout USING (feature) GROUP BY ALL
    )
    SELECT feature, bin::BIGINT AS bin, low + (bin - 1) * width AS lo, low + bin * width AS hi,
        coalesce(members, 0) AS count, coalesce(members, 0) / nullif(n * width, 0) AS density
    FROM (SELECT *, unnest(generate_series(1, k)) AS bin FROM layout)
    LEFT JOIN binned USING (feature, bin)
    """


def density_curves(values_sql: str) -> str:
    """Return SQL for Gaussian kernel density estimates over a query of ``(feature, v)`` rows."""
    return f"""
    WITH vals AS ({values_sql}),
    stats AS (
        SELECT feature, min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -1 / 5) AS h
        FROM vals GROUP BY feature HAVING low < high
    ),
    grid AS (
        SELECT feature, h, point, low - 3 * h + (point - 1) * (high - low + 6 * h) / 99 AS x
        FROM (SELECT *, unnest(generate_series(1, 100)) AS point FROM stats)
    ),
    curves AS (
        SELECT feature, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS d
        FROM grid JOIN vals USING (feature) GROUP BY ALL
    )
    SELECT feature, point, x, if(d < 1e-12, 0, d) AS density FROM curves
    """


def linear_fit(table: str, x: str, y: str) -> str:
    """Return SQL for the least-squares regression of column ``y`` on column ``x``."""
    return f"""
    SELECT '{x}' AS x, '{y}' AS y, count(*) AS n,
        if(min(u) < max(u), regr_slope(v, u), NULL) AS slope,
        if(min(u) < max(u), regr_intercept(v, u), NULL) AS intercept,
        if(min(u) < max(u) AND min(v) < max(v), pow(corr(v, u), 2), NULL) AS r2,
        if(min(u) < max(u) AND count(*) > 2,
            sqrt(abs(regr_syy(v, u) - regr_slope(v, u) * regr_sxy(v, u)) / abs(count(*) - 2)),
            NULL) AS resid_se,
        avg(u) AS x_mean, regr_sxx(v, u) AS sxx
    FROM (SELECT {x}::DOUBLE AS u, {y}::DOUBLE AS v FROM {table} WHERE u + v IS NOT NULL)
    """


def joint_histogram(table: str, x: str, y: str) -> str:
    """Return SQL for the non-empty bins of a 50 by 50 histogram over two columns."""

    def bin_expr(column: str) -> str:
        low = f"min({column}) OVER ()"
        high = f"max({column}) OVER ()"
        bin_number = f"1 + floor(({column} - {low}) / (({high} - {low}) / 50) + 1e-9)"
        return f"if({low} = {high}, 1, least(50, {bin_number}))::BIGINT"

    return f"""
    SELECT '{x}' AS x, '{y}' AS y, x_bin, y_bin, count(*) AS count
    FROM (SELECT *, {bin_expr(x)} AS x_bin, {bin_expr(y)} AS y_bin FROM {table})
    WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY x_bin, y_bin
    """
