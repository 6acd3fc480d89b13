"""DuckDB SQL for the city and check-in time queries."""

from starsift.plans.common_sql import BUSINESS_CITIES, CHECKIN_EVENTS, DATED_REVIEWS
from starsift.plans.reports_sql import (
    BUSINESS_CHECKINS,
    CHECKIN_PEAKS,
    TRENDING_BUSINESSES,
)

TOP_CITIES_BY_BUSINESSES = """
SELECT row_number() OVER (ORDER BY count(*) DESC, city) AS rank, city, count(*) AS count
FROM businesses GROUP BY city QUALIFY rank <= 10
"""

TOP_CITIES_BY_REVIEWS = """
SELECT row_number() OVER (ORDER BY total DESC, city) AS rank, city, total AS review_count
FROM (
    SELECT city, coalesce(sum(review_count), 0)::BIGINT AS total
    FROM businesses WHERE city <> '' GROUP BY city
)
QUALIFY rank <= 10
"""

TOP_CITIES_BY_CHECKINS = f"""
SELECT row_number() OVER (ORDER BY total DESC, city) AS rank, city, total AS checkin_count
FROM (
    SELECT city, sum(checkin_count)::BIGINT AS total
    FROM ({BUSINESS_CHECKINS}) WHERE city <> '' GROUP BY city
)
QUALIFY rank <= 10
"""

_CITY_MEANS = """
SELECT city, avg(stars) AS stars, avg(review_count) AS review_count
FROM businesses WHERE city <> '' GROUP BY city
"""

BEST_RATED_CITIES = f"""
SELECT row_number() OVER (ORDER BY round(stars, 6) DESC, round(review_count, 6) DESC, city) AS rank,
    city, stars, review_count
FROM ({_CITY_MEANS}) QUALIFY rank <= 10
"""

WORST_RATED_CITIES = f"""
SELECT row_number() OVER (ORDER BY round(stars, 6), round(review_count, 6) DESC, city) AS rank,
    city, stars, review_count
FROM ({_CITY_MEANS}) QUALIFY rank <= 10
"""

CITY_TOP_BUSINESSES = """
SELECT city,
    row_number() OVER (
        PARTITION BY city ORDER BY stars DESC, review_count DESC, business_id
    ) AS rank,
    business_id, name, stars, review_count
FROM (
    SELECT * FROM businesses WHERE is_open = 1 AND business_id IS NOT NULL AND city <> ''
    QUALIFY row_number() OVER (
        PARTITION BY city, business_id ORDER BY stars DESC, review_count DESC, name
    ) = 1
)
QUALIFY rank <= 10
"""

CITY_SCORECARD = f"""
WITH listed AS (
    SELECT city, count(*) AS businesses, count(*) FILTER (is_open = 1) AS open_businesses,
        avg(stars) AS avg_stars, coalesce(sum(review_count), 0)::BIGINT AS review_count
    FROM businesses WHERE city <> '' GROUP BY city
),
visits AS (SELECT city, sum(checkin_count) AS n FROM ({BUSINESS_CHECKINS}) GROUP BY city),
trends AS (SELECT city, count(DISTINCT business_id) AS n FROM ({TRENDING_BUSINESSES}) GROUP BY city)
SELECT listed.*, coalesce(visits.n, 0)::BIGINT AS checkin_count, coalesce(trends.n, 0) AS trending
FROM listed LEFT JOIN visits USING (city) LEFT JOIN trends USING (city)
"""

# Exact counts for the values that ``approx_city_audience`` estimates.
CITY_AUDIENCE = f"""
SELECT city, period, count(*) AS reviews, count(DISTINCT user_id) AS reviewers
FROM (
    SELECT city, user_id, unnest([strftime(written_at, '%Y'), 'all']) AS period
    FROM ({DATED_REVIEWS}) JOIN ({BUSINESS_CITIES}) USING (business_id) WHERE user_id IS NOT NULL
)
GROUP BY city, period
"""

STATUS_SHARE = """
SELECT status, n AS count, ((2000 * n + total) // (2 * total)) / 10 AS pct
FROM (
    SELECT CASE is_open WHEN 0 THEN 'closed' WHEN 1 THEN 'open' ELSE 'unknown' END AS status,
        count(*) AS n, sum(count(*)) OVER () AS total
    FROM businesses GROUP BY status
)
"""

STATUS_AVERAGES = f"""
SELECT status, avg(stars) AS avg_stars, avg(checkin_count) AS avg_checkin_count,
    avg(review_count) AS avg_review_count
FROM (VALUES ('closed', 0), ('open', 1)) statuses(status, is_open)
LEFT JOIN ({BUSINESS_CHECKINS}) USING (is_open)
GROUP BY status
"""

PEAK_TIME_DISTRIBUTION = f"""
SELECT unit, value, count(*) AS businesses, 6 * count(*) AS checkins
FROM ({CHECKIN_PEAKS}) UNPIVOT (value FOR unit IN (year, month, day, hour))
GROUP BY unit, value
"""

CHECKIN_TIME_PROFILE = f"""
SELECT *, checkins / sum(checkins) OVER (PARTITION BY city, unit) AS share
FROM (
    SELECT city, unit, date_part(unit, checked_in_at)::BIGINT AS value, count(*) AS checkins
    FROM (SELECT *, unnest(['year', 'month', 'day', 'hour']) AS unit FROM ({CHECKIN_EVENTS}))
    LEFT JOIN ({BUSINESS_CITIES}) USING (business_id)
    GROUP BY ALL
)
"""

BUSINESS_MONTHLY_ACTIVITY = f"""
SELECT business_id, strftime(coalesce(written_at, checked_in_at), '%Y-%m') AS month,
    count(written_at) AS reviews, count(*) FILTER (stars > 3) AS positive_reviews,
    avg(stars) AS avg_stars, count(checked_in_at) AS checkins
FROM (({DATED_REVIEWS}) UNION ALL BY NAME ({CHECKIN_EVENTS}))
WHERE business_id IS NOT NULL GROUP BY ALL
"""
