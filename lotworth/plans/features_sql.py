"""Expected results of the feature jobs, as DuckDB SQL queries."""

from lotworth.plans.market_sql import (
    BUCKET,
    CATEGORICAL_COLUMNS,
    CLEANED_LISTINGS,
    INDEX_COLUMNS,
    NUMERIC_COLUMNS,
    REQUESTS,
    render_per_column,
    unpivot_sql,
    names,
)

_VARIABLES = f"{NUMERIC_COLUMNS}, {INDEX_COLUMNS}, selling_price"
_FEATURES = f"[{NUMERIC_COLUMNS}, {INDEX_COLUMNS}]::DOUBLE[] AS features"
_SPLIT_LABEL = f"if({BUCKET} < 80, 'train', 'test') AS side"


def _vocabulary_sql(relation: str, columns: str) -> str:
    return f"""(
    SELECT column_name, category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INTEGER
            AS category_index
    FROM {unpivot_sql(relation, columns, "category")}
    WHERE category IS NOT NULL
    GROUP BY column_name, category)"""


def _index_categories_sql(
    relation: str, fit_relation: str, columns: str = CATEGORICAL_COLUMNS
) -> str:
    index_template = """coalesce(@_entry.category_index,
        (SELECT count(*) FROM vocabulary WHERE column_name = '@'))::DOUBLE AS @_index"""
    join_template = "LEFT JOIN vocabulary AS @_entry ON @_entry.column_name = '@' AND @_entry.category = @"
    return f"""(
    WITH vocabulary AS {_vocabulary_sql(fit_relation, columns)}
    SELECT plain.*, {render_per_column(columns, index_template)} FROM {relation} AS plain {render_per_column(columns, join_template, " ")})"""


FEATURIZED_LISTINGS = f"(FROM {_index_categories_sql(CLEANED_LISTINGS, CLEANED_LISTINGS)} WHERE seats IS NOT NULL)"

CATEGORY_VOCABULARY = f"FROM {_vocabulary_sql(CLEANED_LISTINGS, CATEGORICAL_COLUMNS)}"

INDEX_REQUEST_CATEGORIES = f"SELECT request_id, {INDEX_COLUMNS} FROM {_index_categories_sql(REQUESTS, CLEANED_LISTINGS)}"

INDEX_CAR_NAMES = f"""
SELECT listing_id, car_name_index::BIGINT AS car_name_index
FROM {_index_categories_sql(CLEANED_LISTINGS, CLEANED_LISTINGS, "car_name")}
"""

FEATURE_VECTORS = f"SELECT listing_id, {INDEX_COLUMNS}, {_FEATURES}, selling_price FROM {FEATURIZED_LISTINGS}"

PREVIEW_FEATURE_VECTORS = f"""
SELECT listing_id, {_FEATURES}, selling_price FROM {FEATURIZED_LISTINGS} ORDER BY listing_id LIMIT 5
"""

FEATURE_VECTORS_TRAIN_ONLY = f"""
SELECT listing_id, {_SPLIT_LABEL}, {_FEATURES}, selling_price
FROM {_index_categories_sql(CLEANED_LISTINGS, f"(FROM {CLEANED_LISTINGS} WHERE {BUCKET} < 80)")}
WHERE seats IS NOT NULL
"""

FEATURE_COVARIANCES = f"""
WITH variables AS (SELECT unnest({names(_VARIABLES)}) AS name, unnest(range(1, 12)) AS place),
pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, vector[a.place] AS x, vector[b.place] AS y
    FROM variables AS a JOIN variables AS b ON a.place <= b.place
    LEFT JOIN (SELECT [{_VARIABLES}]::DOUBLE[] AS vector FROM {FEATURIZED_LISTINGS}) ON true)
SELECT variable_a, variable_b, count(x) AS row_count, avg(x) AS mean_a, avg(y) AS mean_b,
    covar_pop(x, y) AS covariance,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

KEYED_SPLIT = f"""
SELECT listing_id, {BUCKET} AS bucket, {_SPLIT_LABEL} FROM {CLEANED_LISTINGS} WHERE seats IS NOT NULL
"""
