"""The nine reports as DuckDB SQL, as of 2024-06-30."""

from starsift.plans.common_sql import (
    CHECKIN_EVENTS,
    WORD_COUNTS,
    field_count,
    parse_timestamp,
)

BUSINESS_RANKING = """
SELECT name, city, stars, review_count FROM businesses
ORDER BY stars DESC, review_count DESC, name, city
"""

BUSINESS_BY_CITY = """
SELECT city, count(*) AS count FROM businesses GROUP BY city ORDER BY count DESC, city
"""

BUSINESS_BY_STATUS = (
    "SELECT is_open, count(*) AS count FROM businesses GROUP BY is_open"
)

BUSINESS_CHECKINS = f"""
SELECT name, city, is_open, review_count, stars, {field_count("date")} AS checkin_count
FROM businesses JOIN checkins USING (business_id)
WHERE COLUMNS(*) IS NOT NULL
ORDER BY checkin_count DESC, name, city, is_open, review_count, stars
"""

WORD_COUNTS_POSITIVE = f"""
SELECT word, count FROM ({WORD_COUNTS}) WHERE polarity = 'positive'
ORDER BY count DESC, word LIMIT 100
"""

WORD_COUNTS_NEGATIVE = f"""
SELECT word, count FROM ({WORD_COUNTS}) WHERE polarity = 'negative'
ORDER BY count DESC, word LIMIT 100
"""

USER_DETAILS = f"""
SELECT user_id, review_count, average_stars, 2024 - year(signed_up) AS member_for,
    {field_count("friends")} AS friends
FROM (SELECT *, {parse_timestamp("member_since")} AS signed_up FROM user_profiles)
WHERE COLUMNS(*) IS NOT NULL
"""

TRENDING_BUSINESSES = f"""
WITH liked AS (
    SELECT business_id, count(*) AS positive_reviews FROM reviews
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND stars > 3
        AND {parse_timestamp("date")} >= DATE '2023-06-01'
    GROUP BY business_id HAVING count(*) > 50
),
visited AS (
    SELECT business_id, len([
        entry FOR entry IN string_split(date, ',') IF {parse_timestamp("entry")} >= DATE '2023-07-01'
    ]) AS recent
    FROM checkins WHERE recent > 5
)
SELECT b.business_id, b.name, b.city, positive_reviews, recent AS checkins
FROM liked
LEFT JOIN visited ON visited.business_id = liked.business_id
LEFT JOIN businesses b ON b.business_id = liked.business_id
ORDER BY recent DESC, positive_reviews DESC, b.business_id, b.name, b.city
"""

# Mode of each calendar unit per business. Expects a ``visits`` table of check-in events.
VISIT_PEAKS = """
SELECT business_id,
    (sum(n) FILTER (unit = 'year'))::BIGINT AS checkins,
    first(value ORDER BY n DESC, value) FILTER (unit = 'year') AS year,
    first(value ORDER BY n DESC, value) FILTER (unit = 'month') AS month,
    first(value ORDER BY n DESC, value) FILTER (unit = 'day') AS day,
    first(value ORDER BY n DESC, value) FILTER (unit = 'hour') AS hour
FROM (
    SELECT business_id, unit, date_part(unit, checked_in_at)::BIGINT AS value, count(*) AS n
    FROM (SELECT *, unnest(['year', 'month', 'day', 'hour']) AS unit FROM visits) GROUP BY ALL
)
GROUP BY business_id
"""

CHECKIN_PEAKS = f"""
WITH visits AS ({CHECKIN_EVENTS})
SELECT b.business_id, b.city, year, month, day, hour
FROM ({VISIT_PEAKS}) peaks LEFT JOIN businesses b ON b.business_id = peaks.business_id
"""
