"""The statistics of users as DuckDB SQL, as of 2024-06-30."""

from starsift.analytics.insights import USER_FEATURES, USER_PAIRS
from starsift.plans import common_sql
from starsift.plans.common_sql import DATED_REVIEWS, parse_timestamp
from starsift.plans.reports_sql import USER_DETAILS

_WITH_DETAILS = f"WITH details AS ({USER_DETAILS})"

USER_FEATURE_VALUES = f"""
SELECT feature, v::DOUBLE AS v
FROM ({USER_DETAILS}) UNPIVOT (v FOR feature IN ({", ".join(USER_FEATURES)}))
"""

USER_HISTOGRAMS = common_sql.histograms(USER_FEATURE_VALUES)

USER_DENSITY_CURVES = common_sql.density_curves(USER_FEATURE_VALUES)

USER_CORRELATION_MATRIX = _WITH_DETAILS + " UNION ALL ".join(f"""
    SELECT '{a}' AS col_a, '{b}' AS col_b,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS corr
    FROM details
    """ for a in USER_FEATURES for b in USER_FEATURES)

USER_LINEAR_FITS = _WITH_DETAILS + " UNION ALL ".join(
    common_sql.linear_fit("details", x, y) for x, y in USER_PAIRS
)

USER_JOINT_HISTOGRAMS = _WITH_DETAILS + " UNION ALL ".join(
    common_sql.joint_histogram("details", x, y) for x, y in USER_PAIRS
)

TENURE_COHORT_RATINGS = f"""
SELECT signup_year, year(written_at) - signup_year AS member_for, count(*) AS reviews,
    count(DISTINCT user_id) AS reviewers, avg(stars) AS avg_stars,
    avg((stars > 3)::INT) AS positive_share
FROM ({DATED_REVIEWS})
JOIN (
    SELECT user_id, year(min({parse_timestamp("member_since")})) AS signup_year
    FROM user_profiles GROUP BY user_id
) USING (user_id)
WHERE stars IS NOT NULL AND signup_year IS NOT NULL
GROUP BY ALL
"""

# Friend graph edges, with one row per direction.
FRIEND_LINKS = """
WITH listed AS (
    SELECT user_id, trim(unnest(string_split(friends, ',')), ' ') AS friend FROM user_profiles
),
named AS (FROM listed WHERE friend <> user_id AND friend IN (SELECT user_id FROM user_profiles))
SELECT user_id, friend FROM named UNION SELECT friend, user_id FROM named
"""

FRIEND_CIRCLES = f"""
WITH RECURSIVE links AS MATERIALIZED ({FRIEND_LINKS}),
circles(user_id, circle_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM user_profiles WHERE user_id IS NOT NULL
    UNION ALL
    SELECT friend, min(changed.circle_id)
    FROM circles changed JOIN links USING (user_id)
    JOIN recurring.circles known ON known.user_id = friend
    WHERE changed.circle_id < known.circle_id GROUP BY friend
)
SELECT user_id, coalesce(degree, 0) AS linked_friends, circle_id,
    count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM circles LEFT JOIN (SELECT user_id, count(*) AS degree FROM links GROUP BY ALL) USING (user_id)
"""
