"""Expected results of the exact (non-approximate) monitoring jobs, as DuckDB SQL queries."""

from lotworth.plans.market_sql import (
    CATEGORICAL_COLUMNS,
    CLEANED_LISTINGS,
    DEALS,
    LATEST_MODEL,
    R2,
    REQUESTS,
    RMSE,
    unpivot_sql,
    score_sql,
    utc_month,
)
from lotworth.plans.scoring_sql import SCORE_REQUESTS_AS_OF
from lotworth.plans.uploads_sql import REPLACE_DEALER_STOCK

_COMPLETE_LISTINGS = f"(FROM {CLEANED_LISTINGS} WHERE seats IS NOT NULL)"
_SCORED_BY_LATEST_MODEL = score_sql(f"{_COMPLETE_LISTINGS}, {LATEST_MODEL}")
_MEAN_ERROR = "avg(selling_price - prediction) AS mean_error"

SCORED_BY_ALL_MODELS = score_sql(f"{_COMPLETE_LISTINGS}, price_models")

EVALUATE_SAVED_MODELS = f"""
SELECT model_id, count(prediction) AS row_count, {RMSE}, {R2}
FROM (SELECT model_id FROM price_models) LEFT JOIN {SCORED_BY_ALL_MODELS} USING (model_id)
GROUP BY model_id
"""

RESIDUAL_REPORT = f"""
SELECT *, abs(selling_price - prediction) AS error
FROM (
    SELECT listing_id, car_name, selling_price, round(prediction) AS prediction
    FROM {_SCORED_BY_LATEST_MODEL})
"""

ERROR_BY_SEGMENT = f"""
SELECT column_name, category, count(*) AS row_count, {_MEAN_ERROR}, {RMSE}, {R2}
FROM {unpivot_sql(_SCORED_BY_LATEST_MODEL, CATEGORICAL_COLUMNS, "category")} GROUP BY ALL
"""

ERROR_BY_DEALER = f"""
SELECT dealer_id, count(*) AS row_count, {_MEAN_ERROR}, {RMSE}, {R2}
FROM {score_sql(f"({REPLACE_DEALER_STOCK}), {LATEST_MODEL}")}
WHERE selling_price - prediction IS NOT NULL GROUP BY ALL
"""

WORST_ERRORS_PER_CAR_NAME = f"""
SELECT car_name,
    row_number() OVER (PARTITION BY car_name ORDER BY error DESC, listing_id)::INTEGER
        AS error_rank,
    listing_id, selling_price, prediction, error
FROM ({RESIDUAL_REPORT}) WHERE car_name IS NOT NULL QUALIFY error_rank <= 3
"""

CALIBRATION_BY_PRICE_BAND = f"""
SELECT floor(prediction / 100000)::BIGINT * 100000 AS band_from, count(*) AS row_count,
    avg(prediction) AS mean_prediction, avg(selling_price) AS mean_price, {RMSE}
FROM ({RESIDUAL_REPORT}) GROUP BY ALL
"""

EVALUATE_ASKING_PRICES = f"""
WITH pairs AS (
    SELECT selling_price, asking_price AS prediction
    FROM {DEALS} JOIN {REQUESTS} USING (request_id))
SELECT count(*) AS row_count, (SELECT count(*) FROM pairs) - count(*) AS skipped_rows, {RMSE}, {R2}
FROM pairs WHERE selling_price IS NOT NULL AND isfinite(prediction)
"""

REALIZED_ERROR_BY_MONTH = f"""
SELECT {utc_month("closed_at")} AS closed_month, model_id, count(*) AS deal_count,
    {_MEAN_ERROR}, {RMSE}, {R2}
FROM {DEALS} JOIN ({SCORE_REQUESTS_AS_OF}) USING (request_id)
WHERE status = 'scored' AND selling_price IS NOT NULL AND closed_at IS NOT NULL
GROUP BY ALL
"""
