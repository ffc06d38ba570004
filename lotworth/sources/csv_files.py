"""Read CSV files with a header as strings, with a declared schema or with an inferred schema.

Spark's CSV reader only splits lines and validates headers. Fields are parsed afterwards, because
its parser fails the whole job if one line has too many fields. Among the ``options``, ``sep`` is
the field delimiter; others, such as ``encoding`` or ``lineSep``, are passed to Spark's reader.
"""

import csv
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import (
    aggregate_and_unpivot,
    with_columns_no_pushdown,
    quoted,
)
from lotworth.functions.csv_fields import field_text, split_fields
from lotworth.functions.numbers import infer_data_type, parse_as_type
from lotworth.sources.tables import CAR_COLUMNS, CAR_TYPES, create_small_df

# A small synthetic dataset for trying the commands without real data.
DEFAULT_DATA_PATH = f"file:{Path(__file__).with_name('sample_listings.csv')}"

LINE_SCHEMA = "_line string"
# Disable quoting and use Unicode noncharacters as the delimiter to read each line as one field.
LINE_OPTIONS = {
    "header": "true",
    "recursiveFileLookup": "true",
    "quote": "",
    "escape": "",
    "delimiter": "\ufdd0\uffff\ufdef",
}


def resolve_data_path(path: str | None = None) -> str:
    """Return ``path``, falling back to the ``DATA_PATH`` environment variable, then the default."""
    return path or os.environ.get("DATA_PATH") or DEFAULT_DATA_PATH


def text_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in columns)


def read_raw(spark: SparkSession, path: str | None = None, **options: str) -> DataFrame:
    """Read Parquet if the resolved path ends in ``.parquet``, otherwise CSV as strings.

    Cleaning casts the columns it needs, so no schema inference pass is required.
    """
    path = resolve_data_path(path)
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_csv(spark, path, **options)


def read_text_csv(
    spark: SparkSession, path: str, sep: str = ",", **options: str
) -> DataFrame:
    """Read CSV files into string columns named by the header. Empty fields become null.

    All files must have the same header; a mismatch fails the job instead of shifting columns.
    Empty or duplicate column names are suffixed with their position. An empty directory yields an
    empty DataFrame with the car columns.
    """
    try:
        lines_df = spark.read.options(**LINE_OPTIONS | options).csv(
            path, enforceSchema=False
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_small_df(spark, [], text_schema(CAR_COLUMNS))
    if not lines_df.columns:
        return create_small_df(spark, [], text_schema(CAR_COLUMNS))
    (header,) = csv.reader(lines_df.columns, delimiter=sep)
    counts = Counter(name.lower() for name in header)
    names = [
        n if n and counts[n.lower()] == 1 else f"{n or '_c'}{i}"
        for i, n in enumerate(header)
    ]
    return parse_fields(lines_df.toDF("_line"), names, sep)


def parse_fields(
    lines_df: DataFrame, names: Sequence[str], sep: str = ",", strict: bool = False
) -> DataFrame:
    """Replace ``_line`` with one string column per field.

    With ``strict``, a line with the wrong field count fails the job.
    """
    fields = split_fields(F.col("_line"), sep)
    if strict:
        error = F.raise_error(
            F.concat(F.lit("MALFORMED line: "), F.left("_line", F.lit(200)))
        )
        fields = F.when(F.array_size(fields) == len(names), fields).otherwise(error)
    columns = {name: F.get("_fields", index) for index, name in enumerate(names)}
    fields_df = (
        lines_df.withColumn("_fields", fields)
        .withColumns(columns)
        .drop("_line", "_fields")
    )
    return with_columns_no_pushdown(
        fields_df, {name: field_text(F.col(quoted(name))) for name in names}
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] = CAR_TYPES,
    strict: bool = False,
    sep: str = ",",
    **options: str,
) -> DataFrame:
    """Read CSV files with a declared schema, mapping fields to columns by position.

    Missing or unparseable fields become null, and extra fields are ignored.
    With ``strict``, they fail the job instead.
    """
    lines_df = (
        spark.read.options(**LINE_OPTIONS | options).schema(LINE_SCHEMA).csv(path)
    )
    fields_df = parse_fields(lines_df, list(types), sep, strict)
    return fields_df.select(
        *[_cast_column(name, dtype, strict) for name, dtype in types.items()]
    )


def infer_schema(df: DataFrame) -> DataFrame:
    """Return each string column's ``ordinal``, name and the narrowest type that fits its values."""
    column_exprs = (
        {
            "ordinal": F.lit(ordinal),
            "column_name": F.lit(name),
            "data_type": F.coalesce(
                infer_data_type(F.col(quoted(name))), F.lit("string")
            ),
            "nullable": F.lit(True),
        }
        for ordinal, name in enumerate(df.columns, start=1)
    )
    return aggregate_and_unpivot(df, column_exprs)


def read_inferred_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files with column types from ``infer_schema``, which costs an extra pass."""
    fields_df = read_text_csv(spark, path, **options)
    schema_rows = infer_schema(fields_df).collect()
    return fields_df.select(
        *[_cast_column(row.column_name, row.data_type) for row in schema_rows]
    )


def _cast_column(name: str, data_type: str, strict: bool = False) -> Column:
    text = F.col(quoted(name))
    value = parse_as_type(text, data_type)
    if strict:
        error = F.raise_error(
            F.concat(F.lit(f"Not a valid {data_type} in {name}: "), text)
        )
        value = F.when(text.isNotNull(), F.coalesce(value, error))
    return value.alias(name)
