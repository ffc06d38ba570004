"""DuckDB SQL equivalents of the data quality jobs that produce exact results."""

from lotworth.plans.market_sql import (
    CATEGORICAL_COLUMNS,
    CLEANED_LISTINGS,
    NUMERIC_COLUMNS,
    REQUESTS,
    REQUIRED_COLUMNS,
    render_per_column,
    unpivot_sql,
    names,
)

_NULL_MESSAGE = """if(count(@) < count(*),
    ['Column ''@'' has ' || (count(*) - count(@)) || ' null values'], [])"""

VALIDATION_ISSUES = f"""
SELECT count(*) AS total_rows,
    if(count(*) = 0, ['DataFrame is empty'], {render_per_column(REQUIRED_COLUMNS, _NULL_MESSAGE, " || ")}) AS issues
FROM {CLEANED_LISTINGS}
"""

_NUMBER_PROFILE = """
SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS stddev,
    min(@)::DOUBLE AS min_number, max(@)::DOUBLE AS max_number,
    NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM kept
"""
_TEXT_PROFILE = (
    " SELECT '@', count(@), NULL, NULL, NULL, NULL, min(@), max(@) FROM kept "
)

PROFILE_CLEANED_LISTINGS = f"""
WITH kept AS {CLEANED_LISTINGS}
{render_per_column("selling_price, " + NUMERIC_COLUMNS, _NUMBER_PROFILE, "UNION ALL")}
UNION ALL {render_per_column("car_name, " + CATEGORICAL_COLUMNS, _TEXT_PROFILE, "UNION ALL")}
"""

_LISTINGS_AND_REQUESTS = f"""(
SELECT 1 AS listing, 0 AS request, {NUMERIC_COLUMNS}, {CATEGORICAL_COLUMNS} FROM {CLEANED_LISTINGS}
UNION ALL SELECT 0, 1, {NUMERIC_COLUMNS}, {CATEGORICAL_COLUMNS} FROM {REQUESTS})
"""

REQUEST_FEATURE_DRIFT = f"""
WITH steps AS (
    SELECT column_name AS feature, value, listing, request,
        sum(listing) OVER up_to / nullif(sum(listing) OVER whole, 0)
            - sum(request) OVER up_to / nullif(sum(request) OVER whole, 0) AS gap
    FROM {unpivot_sql(_LISTINGS_AND_REQUESTS, NUMERIC_COLUMNS, "value", "DOUBLE")}
    WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value))
SELECT feature,
    count(*) FILTER (listing = 1) AS listing_count, avg(value) FILTER (listing = 1) AS listing_mean,
    count(*) FILTER (request = 1) AS request_count, avg(value) FILTER (request = 1) AS request_mean,
    max(abs(gap)) AS max_gap
FROM unnest({names(NUMERIC_COLUMNS)}) AS wanted(feature) LEFT JOIN steps USING (feature)
GROUP BY feature
"""

REQUEST_CATEGORY_DRIFT = f"""
SELECT *,
    listing_count / nullif(sum(listing_count) OVER (PARTITION BY column_name), 0) AS listing_share,
    request_count / nullif(sum(request_count) OVER (PARTITION BY column_name), 0) AS request_share
FROM (
    SELECT column_name, category,
        sum(listing)::BIGINT AS listing_count, sum(request)::BIGINT AS request_count
    FROM {unpivot_sql(_LISTINGS_AND_REQUESTS, CATEGORICAL_COLUMNS, "category")}
    GROUP BY ALL)
"""
