"""DuckDB SQL equivalents of the request streams' final results."""

from lotworth.plans.market_sql import (
    CATEGORICAL_COLUMNS,
    DEALS,
    LATEST_MODEL,
    NUMERIC_COLUMNS,
    SCORED_REQUESTS,
    RMSE,
    UNIT_COLUMNS,
    render_per_column,
    unpivot_sql,
    names,
    utc_day,
)

STREAM_DAILY_VALIDATION = f"""
SELECT {utc_day("requested_at")} AS request_day, column_name, count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(text) FILTER (
        column_name = 'asking_price' AND isnan(asking_price)
        OR list_contains({names(UNIT_COLUMNS)}, column_name)
            AND try_cast(regexp_extract(text, '[0-9.]+') AS DOUBLE) IS NULL) AS unreadable_count
FROM {unpivot_sql("price_requests", f"{NUMERIC_COLUMNS}, {CATEGORICAL_COLUMNS}, asking_price", "text")}
GROUP BY ALL
"""

_UNSEEN = f"""
SELECT '@' AS column_name, @ AS category, count(*) AS row_count,
    min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM price_requests, {LATEST_MODEL}
WHERE @ IS NOT NULL AND NOT list_contains(@_labels, @)
GROUP BY @
"""

STREAM_UNSEEN_CATEGORIES = render_per_column(CATEGORICAL_COLUMNS, _UNSEEN, "UNION ALL")

STREAM_SCORE_REQUESTS = f"""
SELECT request_id, model_id, if(prediction IS NULL, 'incomplete', 'scored') AS status, prediction
FROM {SCORED_REQUESTS}
"""

STREAM_REALIZED_ERROR = f"""
SELECT {utc_day("closed_at")} AS closed_day, count(*) AS deal_count,
    avg(selling_price - prediction) AS mean_error, {RMSE}
FROM {DEALS} JOIN {SCORED_REQUESTS} USING (request_id)
WHERE selling_price - prediction IS NOT NULL
    AND epoch_us(closed_at) - epoch_us(requested_at) BETWEEN 0 AND 720 * 3600000000
GROUP BY ALL
"""
