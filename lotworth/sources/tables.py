"""Schemas and readers for the used-car market's Parquet tables, and a small-DataFrame helper."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Raw listing columns and their types, in CSV column order.
CAR_TYPES = {
    "car_name": "string",
    "year": "int",
    "selling_price": "int",
    "km_driven": "int",
    "fuel": "string",
    "seller_type": "string",
    "transmission": "string",
    "owner": "string",
    "mileage": "string",
    "engine": "string",
    "max_power": "string",
    "seats": "int",
}
CAR_COLUMNS = tuple(CAR_TYPES)
# Surrogate key column for rows without an ID; unique even across duplicate rows.
ROW_KEY = "_row_key"

_CAR_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CAR_TYPES.items())
_UNPRICED_CAR_SCHEMA = _CAR_SCHEMA.replace("selling_price int, ", "")

SCHEMAS = {
    "car_listings": f"listing_id bigint, {_CAR_SCHEMA}, listed_at timestamp",
    "listing_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "dealer_uploads": "upload_id bigint, dealer_id bigint, uploaded_at timestamp, csv_text string",
    "listing_changes": (
        "change_id bigint, listing_id bigint, change_type string, changed_at timestamp, "
        f"received_at timestamp, {_CAR_SCHEMA}"
    ),
    "price_requests": (
        "request_id bigint, requested_at timestamp, received_at timestamp, "
        f"{_UNPRICED_CAR_SCHEMA}, asking_price double"
    ),
    "closed_deals": (
        "deal_id bigint, request_id bigint, closed_at timestamp, received_at timestamp, "
        "selling_price int"
    ),
    "price_models": (
        "model_id bigint, saved_at timestamp, intercept double, coefficients array<double>, "
        "fuel_labels array<string>, seller_type_labels array<string>, "
        "transmission_labels array<string>, owner_labels array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but drop columns missing from the files instead of null-filling them."""
    df = read_table(spark, data_dir, name)
    try:
        stored_columns = spark.read.parquet(f"{data_dir}/{name}.parquet").columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return df
    return df.drop(*df.drop(*stored_columns).columns)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python workers that a list would need."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
