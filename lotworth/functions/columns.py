"""General helpers for building multi-column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.numbers import is_finite


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def floating_columns(df: DataFrame) -> set[str]:
    return {name for name, data_type in df.dtypes if data_type in ("float", "double")}


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """Return true where none of the named columns is null, NaN or infinite."""
    float_cols = floating_columns(df)
    return all_of(
        is_finite(F.col(name)) if name in float_cols else F.isnotnull(name)
        for name in names
    )


def null_count(name: str) -> Column:
    """Count the column's nulls. Subtracting counts is cheaper than a conditional aggregate."""
    return F.count("*") - F.count(name)


def add_missing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any named columns missing from the DataFrame as null string columns."""
    missing_cols = {
        name: F.lit(None).cast("string") for name in names if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    name_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*name_exprs).cast("array<string>"))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single plan literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def aggregate_and_unpivot(
    df: DataFrame, records: Iterable[Mapping[str, Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute multiple records of aggregates in one pass, with one row per group and record."""
    struct_array = F.array(*[F.struct(*alias_columns(record)) for record in records])
    return (
        df.groupBy(*by)
        .agg(struct_array.alias("records"))
        .select(*by, F.inline("records"))
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Use this for expensive expressions that are filtered on later. Catalyst inlines a projected
    expression into every filter it pushes below the projection. Filters on generator output are
    not pushed down, so these expressions are evaluated once per row, while filters on other
    columns still reach the scan.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    generator = F.inline(F.array(F.struct(*alias_columns(columns))))
    return df.select(*map(quoted, passthrough_cols), generator).select(
        *map(quoted, output_cols)
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
