"""DuckDB SQL for review text analysis."""

from starsift.plans.common_sql import BUSINESS_CITIES, TOKENS, WORD_COUNTS, WORDS

TOP_WORDS = f"""
SELECT polarity, row_number() OVER (PARTITION BY polarity ORDER BY count DESC, word) AS rank,
    word, count
FROM ({WORD_COUNTS}) QUALIFY rank <= 60
"""

DISTINCTIVE_WORDS = f"""
WITH counts AS (
    SELECT side, word, count(*) FILTER (polarity = side) AS own,
        count(*) FILTER (polarity <> side) AS other
    FROM (SELECT *, unnest(['positive', 'negative']) AS side FROM ({WORDS}))
    GROUP BY side, word
)
SELECT side AS polarity,
    row_number() OVER (PARTITION BY side ORDER BY (own + 1) / (other + 1) DESC, word) AS rank,
    word, own AS count, other AS other_count, ratio
FROM (
    SELECT *, ((own + 1) / (sum(own) OVER w + count(*) OVER w))
        / ((other + 1) / (sum(other) OVER w + count(*) OVER w)) AS ratio
    FROM counts WINDOW w AS (PARTITION BY side)
)
WHERE own > 0 QUALIFY rank <= 100
"""

CITY_TOP_WORDS = f"""
SELECT city, polarity,
    row_number() OVER (PARTITION BY city, polarity ORDER BY count(*) DESC, word) AS rank,
    word, count(*) AS count
FROM ({WORDS}) JOIN ({BUSINESS_CITIES}) USING (business_id)
GROUP BY city, polarity, word QUALIFY rank <= 10
"""

BUSINESS_KEYWORDS = f"""
WITH texts AS (SELECT business_id, {TOKENS} AS tokens FROM reviews WHERE text IS NOT NULL),
weights AS (
    SELECT token, ln(((SELECT count(*) FROM texts) + 1) / (count(*) + 1)) AS idf
    FROM (SELECT unnest(list_distinct(tokens)) AS token FROM texts)
    WHERE token NOT IN (SELECT word FROM stop_words)
    GROUP BY token HAVING count(*) >= 5
),
counts AS (
    SELECT business_id, token, count(*) AS count
    FROM (SELECT business_id, unnest(tokens) AS token FROM texts WHERE business_id IS NOT NULL)
    GROUP BY ALL
)
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY round(count * idf, 9) DESC, token) AS rank,
    token, count, count * idf AS score
FROM counts JOIN weights USING (token) QUALIFY rank <= 5
"""
