"""The statistics and history of trending businesses as DuckDB SQL, as of 2024-06-30."""

from starsift.plans import common_sql
from starsift.plans.common_sql import CHECKIN_EVENTS, DATED_REVIEWS
from starsift.plans.reports_sql import TRENDING_BUSINESSES

TRENDING_HIGH_ACTIVITY = f"""
SELECT metric, business_id, city, value
FROM ({TRENDING_BUSINESSES}) UNPIVOT (value FOR metric IN (checkins, positive_reviews))
WHERE value > 100
"""

TRENDING_IMPUTE_MEAN = f"""
SELECT business_id, name, city, positive_reviews, coalesce(t.checkins, mean) AS checkins,
    t.checkins IS NULL AND mean IS NOT NULL AS imputed
FROM (SELECT *, avg(checkins) OVER () AS mean FROM ({TRENDING_BUSINESSES})) t
"""

_VALUES = f"""
SELECT feature, v::DOUBLE AS v
FROM ({TRENDING_IMPUTE_MEAN}) UNPIVOT (v FOR feature IN (positive_reviews, checkins))
"""

TRENDING_HISTOGRAMS = common_sql.histograms(_VALUES)

TRENDING_DENSITY_CURVES = common_sql.density_curves(_VALUES)

TRENDING_LINEAR_FIT = common_sql.linear_fit(
    f"({TRENDING_BUSINESSES})", "positive_reviews", "checkins"
)

TRENDING_JOINT_HISTOGRAM = common_sql.joint_histogram(
    f"({TRENDING_BUSINESSES})", "positive_reviews", "checkins"
)

TRENDING_BACKFILL = f"""
WITH month_ends AS (
    SELECT last_day(DATE '2023-07-01' + to_months(i::INT)) AS as_of FROM range(12) months(i)
),
liked AS (
    SELECT as_of, business_id, count(*) AS positive_reviews
    FROM ({DATED_REVIEWS}) JOIN month_ends ON date_diff('month', written_at, as_of) BETWEEN 0 AND 12
    WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND stars > 3
    GROUP BY ALL HAVING count(*) > 50
),
visited AS (
    SELECT as_of, business_id, count(*) AS checkins
    FROM ({CHECKIN_EVENTS})
    JOIN month_ends ON date_diff('month', checked_in_at, as_of) BETWEEN 0 AND 11
    GROUP BY ALL HAVING count(*) > 5
)
SELECT *, row_number() OVER (
    PARTITION BY as_of ORDER BY checkins DESC, positive_reviews DESC, business_id
) AS rank
FROM liked LEFT JOIN visited USING (as_of, business_id)
"""
