"""DuckDB SQL equivalents of the scoring jobs."""

from lotworth.plans.market_sql import (
    CLEANED_LISTINGS,
    LATEST_MODEL,
    SCORED_REQUESTS,
    REQUESTS,
    score_sql,
)

SCORE_REQUESTS = f"""
SELECT request_id, model_id, prediction FROM {SCORED_REQUESTS} WHERE prediction IS NOT NULL
"""

_REQUESTS_WITH_AS_OF_MODEL = f"""(
FROM {REQUESTS} LEFT JOIN price_models ON saved_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, model_id DESC) = 1)
"""

SCORE_REQUESTS_AS_OF = f"""
SELECT request_id, model_id,
    CASE WHEN model_id IS NULL THEN 'no_model' WHEN prediction IS NULL THEN 'incomplete'
        ELSE 'scored' END AS status,
    prediction
FROM {score_sql(_REQUESTS_WITH_AS_OF_MODEL)}
"""

EXPLAIN_PREDICTIONS = f"""
SELECT request_id, prediction, base_price,
    if(base_price IS NULL, NULL,
        list_transform(features, lambda x, i: coefficients[i] * (x - means[i]))) AS contributions
FROM {SCORED_REQUESTS}, (
    SELECT avg(prediction) AS base_price,
        [{", ".join(f"avg(features[{index}])" for index in range(1, 11))}] AS means
    FROM {score_sql(f"{CLEANED_LISTINGS}, {LATEST_MODEL}")} WHERE seats IS NOT NULL)
WHERE prediction IS NOT NULL
"""
