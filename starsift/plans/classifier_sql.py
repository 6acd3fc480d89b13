"""DuckDB reference SQL for the classifier's inputs and baseline."""

from starsift.plans.common_sql import REVIEW_BUCKETS, TOKENS

LABELLED_REVIEWS = f"""
SELECT *, (stars > 3)::INT::DOUBLE AS positive, {TOKENS} AS tokens
FROM ({REVIEW_BUCKETS}) WHERE text IS NOT NULL AND stars IS NOT NULL
"""

CLASS_BALANCE = """
SELECT (stars > 3)::INT::DOUBLE AS positive, count(*) AS count,
    (sum(count(*)) OVER ())::BIGINT AS total
FROM reviews WHERE stars IS NOT NULL GROUP BY positive
"""

TRAIN_TEST_SPLIT = f"""
SELECT review_id, user_id, business_id, lot, if(lot < 80, 'train', 'test') AS split
FROM ({REVIEW_BUCKETS})
"""

REVIEW_TOKENS = f"""
SELECT review_id, (stars > 3)::INT::DOUBLE AS positive,
    coalesce(array_to_string(tokens, ' '), '') AS tokenized,
    coalesce(array_to_string(kept, ' '), '') AS filtered,
    len(tokens) AS token_count, len(kept) AS filtered_count
FROM (
    SELECT *, [token FOR token IN tokens IF NOT list_contains(stops, token)] AS kept
    FROM (
        SELECT *, {TOKENS} AS tokens, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
        FROM reviews WHERE text IS NOT NULL
    )
)
"""

BASELINE_PRECISION_RECALL = f"""
WITH labelled AS ({LABELLED_REVIEWS}),
shares AS (SELECT business_id, avg(positive) AS share FROM labelled WHERE lot < 80 GROUP BY ALL),
scored AS (
    SELECT positive,
        coalesce(share, (SELECT avg(positive) FROM labelled WHERE lot < 80)) AS threshold
    FROM labelled LEFT JOIN shares USING (business_id) WHERE lot >= 80
),
curve AS (
    SELECT threshold,
        (sum(count(*)) OVER (ORDER BY threshold DESC))::BIGINT AS selected,
        (sum(sum(positive)) OVER (ORDER BY threshold DESC))::BIGINT AS true_positives,
        (sum(sum(positive)) OVER ())::BIGINT AS test_positives
    FROM scored WHERE threshold IS NOT NULL GROUP BY threshold
)
SELECT *, true_positives / selected AS precision,
    true_positives / nullif(test_positives, 0) AS recall
FROM curve
"""
