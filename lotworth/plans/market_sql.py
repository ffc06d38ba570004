"""DuckDB SQL fragments shared across jobs. Subquery constants include their parentheses."""

CAR_COLUMNS = """car_name, year, selling_price, km_driven, fuel, seller_type, transmission, owner,
    mileage, engine, max_power, seats"""
CATEGORICAL_COLUMNS = "fuel, seller_type, transmission, owner"
NUMERIC_COLUMNS = "year, km_driven, mileage, engine, max_power, seats"
INDEX_COLUMNS = "fuel_index, seller_type_index, transmission_index, owner_index"
REQUIRED_COLUMNS = CAR_COLUMNS.removeprefix("car_name, ")
CRITICAL_COLUMNS = "year, selling_price, km_driven, mileage, engine, max_power"
UNIT_COLUMNS = "mileage, engine, max_power"
INTEGER_COLUMNS = "year, selling_price, km_driven, seats"


def render_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """Render the template per column, replacing ``@`` with its name, and join the results."""
    return separator.join(
        template.replace("@", name.strip()) for name in columns.split(",")
    )


def names(columns: str) -> str:
    """Return the column names as a SQL list of string literals."""
    return "[" + render_per_column(columns, "'@'") + "]"


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into a list of unquoted fields, with empty ones as null."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''))"""


def parse_units_sql(relation: str) -> str:
    parse_exprs = render_per_column(
        UNIT_COLUMNS,
        "nullif(try_cast(regexp_extract(@, '[0-9.]+') AS DOUBLE), 'inf') AS @",
    )
    return f"(SELECT * REPLACE ({parse_exprs}) FROM {relation})"


def clean_sql(relation: str) -> str:
    return f"(FROM {parse_units_sql(relation)} WHERE {IS_CLEAN})"


def clean_text_sql(relation: str) -> str:
    integer_template = r"try_cast(regexp_extract(@, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS @"
    return f"(SELECT * REPLACE ({render_per_column(INTEGER_COLUMNS, integer_template)}) FROM {clean_sql(relation)})"


def unpivot_sql(
    relation: str, columns: str, value_column: str, data_type: str = "VARCHAR"
) -> str:
    """Build SQL that unpivots ``columns`` to ``column_name`` and a value, keeping input columns."""
    select_template = (
        f"SELECT '@' AS column_name, @::{data_type} AS {value_column}, * FROM wide"
    )
    return f"(WITH wide AS (FROM {relation}) {render_per_column(columns, select_template, ' UNION ALL ')})"


def score_sql(relation_with_model: str) -> str:
    """Build SQL that adds ``features`` and ``prediction`` to parsed rows joined with a model."""
    indexes = render_per_column(
        CATEGORICAL_COLUMNS, "coalesce(list_position(@_labels, @) - 1, len(@_labels))"
    )
    terms = " + ".join(f"coefficients[{i}] * features[{i}]" for i in range(1, 11))
    return f"""(
        SELECT *, [{NUMERIC_COLUMNS}, {indexes}]::DOUBLE[] AS features, intercept + {terms} AS prediction
        FROM {relation_with_model})"""


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"date_trunc('month', {utc_day(timestamp)})::DATE"


IS_CLEAN = render_per_column(CRITICAL_COLUMNS, "@ IS NOT NULL", " AND ")
BUCKET = "(('0x' || md5(listing_id || '|42')[:8])::BIGINT % 100)::INTEGER"
RMSE = "sqrt(avg((selling_price - prediction) ** 2)) AS rmse"
R2 = """if(min(selling_price) < max(selling_price),
    1 - avg((selling_price - prediction) ** 2) / var_pop(selling_price), NULL) AS r2"""
INFERRED_TYPE = r"""['int', 'bigint', 'double', 'string'][max(CASE
    WHEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS INTEGER) IS NOT NULL THEN 1
    WHEN text SIMILAR TO '[+-]?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL THEN 2
    WHEN text SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' THEN 3
    WHEN text IS NOT NULL THEN 4 END)]"""

CLEANED_LISTINGS = clean_sql("car_listings")
REQUESTS = parse_units_sql("(SELECT DISTINCT * FROM price_requests)")
DEALS = "(SELECT DISTINCT * FROM closed_deals)"
LATEST_MODEL = "(FROM price_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
SCORED_REQUESTS = score_sql(f"{REQUESTS}, {LATEST_MODEL}")
