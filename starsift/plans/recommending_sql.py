"""DuckDB SQL for the rating model's inputs and baselines."""

from starsift.plans.common_sql import REVIEW_BUCKETS

RATINGS = f"""
SELECT review_id, user_id, business_id, stars, lot FROM ({REVIEW_BUCKETS})
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
"""

INDEX_IDS = f"""
WITH counts AS (
    SELECT kind, if(kind = 'user', user_id, business_id) AS id,
        count(*) FILTER (lot < 80) AS train_rows
    FROM (SELECT *, unnest(['user', 'business']) AS kind FROM ({RATINGS})) GROUP BY ALL
)
SELECT *, if(
    train_rows > 0,
    row_number() OVER (PARTITION BY kind ORDER BY train_rows DESC, id) - 1,
    count(*) FILTER (train_rows > 0) OVER (PARTITION BY kind)
) AS idx
FROM counts
"""

_HELD_OUT = f"""
WITH ratings AS ({RATINGS}), train AS (FROM ratings WHERE lot < 80)
SELECT *, (SELECT avg(stars) FROM train) AS global_mean
FROM ratings
LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY ALL) USING (user_id)
LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM train GROUP BY ALL)
    USING (business_id)
WHERE lot >= 80
"""

RATING_BASELINE_METRICS = f"WITH held_out AS ({_HELD_OUT})" + " UNION ALL ".join(f"""
    SELECT '{predictor}' AS predictor, count(*) AS n,
        round(sqrt(avg(pow(stars - {predictor}, 2))), 6) AS rmse,
        round(1 - avg(pow(stars - {predictor}, 2)) / nullif(var_pop(stars), 0), 6) AS r2
    FROM held_out WHERE user_mean IS NOT NULL AND business_mean IS NOT NULL
    """ for predictor in ("global_mean", "user_mean", "business_mean"))

COLD_START_COVERAGE = f"""
SELECT user_known, business_known, count(stars) AS ratings, count(DISTINCT user_id) AS users,
    count(DISTINCT business_id) AS businesses,
    count(stars) / nullif(sum(count(stars)) OVER (), 0) AS share
FROM (VALUES (true, true), (true, false), (false, true), (false, false))
    cases(user_known, business_known)
LEFT JOIN ({_HELD_OUT})
    ON user_known = (user_mean IS NOT NULL) AND business_known = (business_mean IS NOT NULL)
GROUP BY user_known, business_known
"""
