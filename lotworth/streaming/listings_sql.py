"""DuckDB SQL equivalents of the listing streams' final results."""

from lotworth.plans.ingest_sql import EXPORTED_FIELDS, MERGE_LISTING_CHANGES
from lotworth.plans.market_sql import clean_sql, clean_text_sql

STREAM_CLEAN_CSV_FILES = f"""
SELECT file_id, count(kept.line_text) AS cleaned_rows, count(*) - cleaned_rows AS dropped_rows,
    coalesce(sum(kept.selling_price), 0)::BIGINT AS price_sum
FROM {EXPORTED_FIELDS} LEFT JOIN {clean_text_sql(EXPORTED_FIELDS)} AS kept USING (file_id, line_no)
GROUP BY file_id
"""

STREAM_UPSERT_LISTINGS = f"FROM {clean_sql(f'({MERGE_LISTING_CHANGES})')}"
