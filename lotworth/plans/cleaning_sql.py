"""Expected results of the cleaning jobs, as DuckDB SQL queries."""

from lotworth.plans.market_sql import (
    BUCKET,
    CAR_COLUMNS,
    CATEGORICAL_COLUMNS,
    CLEANED_LISTINGS,
    CRITICAL_COLUMNS,
    IS_CLEAN,
    REQUIRED_COLUMNS,
    UNIT_COLUMNS,
    render_per_column,
    unpivot_sql,
    parse_units_sql,
    utc_month,
)

_FLAGGED_LISTINGS = (
    f"(SELECT *, {IS_CLEAN} AS kept FROM {parse_units_sql('car_listings')})"
)

PREVIEW_LISTINGS = (
    f"SELECT listing_id, {CAR_COLUMNS} FROM car_listings ORDER BY listing_id LIMIT 10"
)

PARSE_UNIT_NUMBERS = (
    f"SELECT listing_id, {UNIT_COLUMNS} FROM {parse_units_sql('car_listings')}"
)

CLEAN_LISTINGS = f"SELECT listing_id, {CAR_COLUMNS} FROM {CLEANED_LISTINGS}"

DROPPED_LISTINGS = f"""
SELECT listing_id,
    {render_per_column(CRITICAL_COLUMNS, "if(raw.@ IS NULL, ['@'], [])", " || ")} AS null_columns,
    {render_per_column(UNIT_COLUMNS, "if(raw.@ IS NOT NULL AND marked.@ IS NULL, ['@'], [])", " || ")}
        AS unreadable_columns
FROM car_listings AS raw JOIN {_FLAGGED_LISTINGS} AS marked USING (listing_id)
WHERE NOT kept
"""

UNIT_TEXT_FORMS = f"""
SELECT column_name, regexp_replace(text, '[0-9]+', '#', 'g') AS form, count(*) AS row_count,
    count(number) AS parsed_count, min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT *, try_cast(regexp_extract(text, '[0-9.]+') AS DOUBLE) AS number
    FROM {unpivot_sql("car_listings", UNIT_COLUMNS, "text")})
WHERE text IS NOT NULL
GROUP BY ALL
"""

_COLUMN_NULLS = """
SELECT '@' AS column_name, count(*) AS raw_rows, count(*) - count(raw.@) AS raw_nulls,
    count(kept.listing_id) AS cleaned_rows, cleaned_rows - count(kept.@) AS cleaned_nulls,
    cleaned_nulls = 0 AS passed
FROM car_listings AS raw LEFT JOIN kept ON raw.listing_id = kept.listing_id
"""

NULL_COUNTS = f"WITH kept AS {CLEANED_LISTINGS} {render_per_column(REQUIRED_COLUMNS, _COLUMN_NULLS, 'UNION ALL')}"

STAGE_ROW_COUNTS = f"""
SELECT count(*) AS raw_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept) AS cleaned_rows,
    count(*) FILTER (kept AND seats IS NULL) AS skipped_rows,
    count(seats) FILTER (kept) AS featured_rows,
    count(seats) FILTER (kept AND {BUCKET} < 80) AS train_rows,
    count(seats) FILTER (kept AND {BUCKET} >= 80) AS test_rows,
    10 AS feature_count
FROM {_FLAGGED_LISTINGS}
"""

MONTHLY_DATA_QUALITY = f"""
SELECT {utc_month("listed_at")} AS listed_month, seller_type, count(*) AS raw_rows,
    count(*) FILTER (NOT kept) AS dropped_rows,
    count(*) FILTER (kept AND seats IS NULL) AS skipped_rows,
    count(*) FILTER (kept AND ({render_per_column(CATEGORICAL_COLUMNS, "@ IS NULL", " OR ")})) AS null_category_rows,
    (raw_rows - dropped_rows - skipped_rows) / raw_rows AS usable_share
FROM {_FLAGGED_LISTINGS}
GROUP BY listed_month, seller_type
"""
