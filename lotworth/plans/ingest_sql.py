"""Expected results of the ingest jobs, as DuckDB SQL queries."""

from lotworth.plans.market_sql import (
    CAR_COLUMNS,
    INFERRED_TYPE,
    INTEGER_COLUMNS,
    clean_text_sql,
    render_per_column,
    split_fields_sql,
    unpivot_sql,
    names,
)

_STRICT_INTEGER = "try_cast(if(@ SIMILAR TO '[+-]?[0-9]+', @, NULL) AS INTEGER)"

EXPORTED_FIELDS = f"""(
SELECT file_id, line_no, line_text, len(fields) AS field_count,
    {render_per_column(CAR_COLUMNS, f"fields[list_position({names(CAR_COLUMNS)}, '@')] AS @")}
FROM (SELECT *, {split_fields_sql("line_text")} AS fields FROM listing_csv_lines)
WHERE line_no > 1 AND line_text NOT SIMILAR TO ' *')
"""

READ_CSV_WITH_SCHEMA = f"""
SELECT * REPLACE ({render_per_column(INTEGER_COLUMNS, _STRICT_INTEGER + " AS @")})
FROM (SELECT {CAR_COLUMNS} FROM {EXPORTED_FIELDS})
"""

INFER_CSV_SCHEMA = f"""
SELECT list_position({names(CAR_COLUMNS)}, column_name) AS ordinal, column_name,
    coalesce({INFERRED_TYPE}, 'string') AS data_type, true AS nullable
FROM unnest({names(CAR_COLUMNS)}) AS header(column_name)
LEFT JOIN {unpivot_sql(EXPORTED_FIELDS, CAR_COLUMNS, "text")} USING (column_name)
GROUP BY column_name
"""

_BAD_COLUMNS = render_per_column(
    INTEGER_COLUMNS,
    f"if(@ IS NOT NULL AND {_STRICT_INTEGER} IS NULL, ['@'], [])",
    " || ",
)

MALFORMED_CSV_LINES = f"""
SELECT file_id, line_no,
    CASE WHEN field_count < 12 THEN 'too_few_fields'
        WHEN field_count > 12 THEN 'too_many_fields'
        WHEN len(bad_columns) > 0 THEN 'bad_integer' END AS reason,
    field_count::INTEGER AS field_count, bad_columns, line_text
FROM (SELECT *, {_BAD_COLUMNS} AS bad_columns FROM {EXPORTED_FIELDS})
WHERE reason IS NOT NULL
"""

LOAD_CLEAN_TABLE_FROM_CSV = (
    f"SELECT {CAR_COLUMNS} FROM {clean_text_sql(EXPORTED_FIELDS)}"
)

MERGE_LISTING_CHANGES = f"""
SELECT listing_id, {CAR_COLUMNS}, NULL::BIGINT AS change_id
FROM car_listings ANTI JOIN listing_changes USING (listing_id)
UNION ALL
SELECT listing_id, {CAR_COLUMNS}, change_id
FROM listing_changes
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
"""
