"""DuckDB SQL equivalents of the upload jobs."""

from lotworth.plans.market_sql import (
    CAR_COLUMNS,
    CRITICAL_COLUMNS,
    INFERRED_TYPE,
    INTEGER_COLUMNS,
    REQUIRED_COLUMNS,
    clean_text_sql,
    render_per_column,
    split_fields_sql,
    unpivot_sql,
    names,
)

_LINES = r"""list_filter(
    string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
    lambda line: line NOT SIMILAR TO ' *')"""

_FILES = f"""(
SELECT upload_id, dealer_id, uploaded_at, {split_fields_sql("lines[1]")} AS header, lines[2:] AS data_lines
FROM (SELECT *, {_LINES} AS lines FROM dealer_uploads))
"""

READ_UPLOADS_BY_HEADER = f"""
SELECT upload_id, row_no::INTEGER AS row_no, {render_per_column(CAR_COLUMNS, "fields[list_position(header, '@')] AS @")}
FROM (
    SELECT *, {split_fields_sql("line")} AS fields
    FROM (
        SELECT upload_id, header, unnest(data_lines) AS line,
            generate_subscripts(data_lines, 1) AS row_no
        FROM {_FILES}))
"""

_NULL_MESSAGE = """if(list_contains(header, '@') AND @ > 0,
    ['Column ''@'' has ' || @ || ' null values'], [])"""

VALIDATE_UPLOADS = f"""
WITH nulls AS (
    SELECT upload_id, count(*) AS size, {render_per_column(REQUIRED_COLUMNS, "count(*) - count(@) AS @")}
    FROM ({READ_UPLOADS_BY_HEADER}) GROUP BY upload_id),
headers AS (
    SELECT *, list_filter({names(REQUIRED_COLUMNS)}, lambda c: NOT list_contains(header, c)) AS missing
    FROM {_FILES})
SELECT upload_id, coalesce(size, 0) AS total_rows,
    if(size IS NULL, ['DataFrame is empty'],
        if(missing = [], [],
            ['Missing columns: [''' || array_to_string(missing, ''', ''') || ''']'])
        || {render_per_column(REQUIRED_COLUMNS, _NULL_MESSAGE, " || ")}) AS issues
FROM headers LEFT JOIN nulls USING (upload_id)
"""

UPLOAD_SCHEMA_CONFORMITY = f"""
SELECT upload_id, column_name, 'missing' AS finding, NULL::VARCHAR AS found_type
FROM (SELECT upload_id, header, unnest({names(CAR_COLUMNS)}) AS column_name FROM {_FILES})
WHERE NOT list_contains(header, column_name)
UNION
SELECT upload_id, column_name, 'unexpected', NULL
FROM (SELECT upload_id, unnest(header) AS column_name FROM {_FILES})
WHERE NOT list_contains({names(CAR_COLUMNS)}, column_name)
UNION
SELECT upload_id, column_name, 'type_mismatch', {INFERRED_TYPE} AS found_type
FROM {unpivot_sql(f"({READ_UPLOADS_BY_HEADER})", INTEGER_COLUMNS, "text")}
GROUP BY upload_id, column_name HAVING found_type <> 'int'
"""

REPLACE_DEALER_STOCK = f"""
SELECT dealer_id, upload_id, row_no, {CAR_COLUMNS}
FROM {clean_text_sql(f"({READ_UPLOADS_BY_HEADER})")}
JOIN (
    SELECT dealer_id, upload_id FROM {_FILES} WHERE list_has_all(header, {names(CRITICAL_COLUMNS)})
    QUALIFY row_number() OVER (PARTITION BY dealer_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
) USING (upload_id)
"""
