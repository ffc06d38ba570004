"""Exact data profiling: schema, row previews, summary statistics and unit formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lotworth.functions.columns import aggregate_and_unpivot, quoted
from lotworth.functions.numbers import mask_digits, unit_number
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.sources.tables import create_small_df


def schema_table(df: DataFrame) -> DataFrame:
    """Return one row per column: ``ordinal``, ``column_name``, ``data_type`` and ``nullable``."""
    fields = [
        (ordinal, field.name, field.dataType.simpleString(), field.nullable)
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    schema = "ordinal int, column_name string, data_type string, nullable boolean"
    return create_small_df(df.sparkSession, fields, schema)


def preview(
    df: DataFrame, order_by: Sequence[Column | str], size: int = 10
) -> DataFrame:
    """Return the first ``size`` rows in order, using a per-partition top-k, not a full sort."""
    return df.orderBy(*order_by).limit(size)


def profile(df: DataFrame) -> DataFrame:
    """Return each column's non-null count, min and max, plus mean and stddev if it is numeric."""
    records = []
    for field in df.schema:
        column = F.col(quoted(field.name))
        record = {"column_name": F.lit(field.name), "value_count": F.count(column)}
        numeric_aggs = {
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min_number": F.min,
            "max_number": F.max,
        }
        string_aggs = {"min_text": F.min, "max_text": F.max}
        cast_type = "double" if isinstance(field.dataType, NumericType) else "string"
        for aggs, agg_type in ((numeric_aggs, "double"), (string_aggs, "string")):
            for name, agg_fn in aggs.items():
                value = (
                    agg_fn(column.cast(cast_type))
                    if cast_type == agg_type
                    else F.lit(None)
                )
                record[name] = value.cast(agg_type)
        records.append(record)
    return aggregate_and_unpivot(df, records)


def profile_unit_formats(
    raw_df: DataFrame, roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Return row counts, parsed counts and the parsed value range per unit column and format.

    Identical strings are aggregated first, so the regexes run once per distinct value.
    """
    value_counts_df = (
        raw_df.unpivot([], list(roles.unit_text), "column_name", "text")
        .filter(F.isnotnull("text"))
        .groupBy("column_name", "text")
        .count()
    )
    return (
        value_counts_df.withColumn(
            "number", unit_number(F.col("text"), roles.number_pattern)
        )
        .groupBy("column_name", mask_digits(F.col("text")).alias("form"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnotnull("number"), F.col("count")).otherwise(0)).alias(
                "parsed_count"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
