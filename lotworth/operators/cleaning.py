"""Parse and cast raw rows and drop incomplete ones. All steps are row-wise and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import (
    all_of,
    all_present,
    with_columns_no_pushdown,
    matching_condition_names,
)
from lotworth.functions.numbers import (
    parse_double,
    is_finite,
    unit_number,
    whole_number,
)
from lotworth.roles import CAR_ROLES, ColumnRoles

# The stage a raw row reaches: dropped by cleaning, cleaned but skipped for a missing numeric
# feature or label, or assembled into a labelled feature vector.
DROPPED = "dropped"
SKIPPED = "skipped"
FEATURED = "featured"
STAGE_COLUMN = "_stage"


def clean(
    raw_df: DataFrame, roles: ColumnRoles = CAR_ROLES, drop_after_cast: bool = False
) -> DataFrame:
    """Parse values with units, drop rows missing a critical value, then cast the integer columns.

    Because the cast comes last, a row with a non-integer critical value, such as ``unknown``, is
    kept with a null for validation to report. ``drop_after_cast`` drops such rows as well.
    """
    # Filter on the raw columns first to enable data skipping and avoid parsing dropped rows.
    parsed_df = parse_units(
        raw_df.filter(all_of(map(F.isnotnull, roles.critical))), roles
    )
    cleaned_df = cast_numbers(
        parsed_df.filter(all_present(parsed_df, roles.critical)), roles
    )
    return (
        cleaned_df.filter(all_present(cleaned_df, roles.critical))
        if drop_after_cast
        else cleaned_df
    )


def with_stage(raw_df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> DataFrame:
    """Convert values as ``clean`` does, but keep every row and set its ``STAGE_COLUMN``."""
    parsed_df = parse_units(raw_df, roles)
    flagged_df = parsed_df.withColumn(
        STAGE_COLUMN, F.when(~all_present(parsed_df, roles.critical), DROPPED)
    )
    typed_df = cast_numbers(flagged_df, roles)
    is_usable = all_present(typed_df, [*roles.numeric, roles.label])
    return typed_df.withColumn(
        STAGE_COLUMN,
        F.coalesce(STAGE_COLUMN, F.when(is_usable, FEATURED).otherwise(SKIPPED)),
    )


def dropped_rows(raw_df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> DataFrame:
    """Return the raw rows ``clean`` drops, with ``null_columns`` and ``unreadable_columns``."""
    parse_exprs = {
        f"_{name}": expr
        for name, expr in _unit_parsing_expressions(raw_df, roles).items()
    }
    present = {name: all_present(raw_df, [name]) for name in roles.critical}
    parseable = {
        name: is_finite(F.col(f"_{name}"))
        for name in present
        if f"_{name}" in parse_exprs
    }
    reasons = {
        "null_columns": matching_condition_names(
            {name: ~present[name] for name in present}
        ),
        "unreadable_columns": matching_condition_names(
            {c: present[c] & ~parseable[c] for c in parseable}
        ),
    }
    dropped_df = with_columns_no_pushdown(raw_df, parse_exprs).filter(
        ~all_of([*present.values(), *parseable.values()])
    )
    return dropped_df.withColumns(reasons).drop(*parse_exprs)


def parse_units(df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> DataFrame:
    """Parse strings with units into numbers. Already numeric columns are only cast to double."""
    return with_columns_no_pushdown(df, _unit_parsing_expressions(df, roles))


def cast_numbers(df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> DataFrame:
    """Cast whole-number columns to 32-bit integers, and other string labels or features to double.

    Values that are unparseable or out of range become null.
    """
    casts = {}
    for name, dtype in df.dtypes:
        if name in roles.whole_numbers and dtype == "string":
            casts[name] = whole_number(F.col(name))
        elif name in roles.whole_numbers and dtype != "int":
            casts[name] = F.col(name).try_cast("int")
        elif name in (roles.label, *roles.numeric) and dtype == "string":
            casts[name] = parse_double(F.col(name))
    return df.withColumns(casts) if casts else df


def _unit_parsing_expressions(df: DataFrame, roles: ColumnRoles) -> dict[str, Column]:
    return {
        name: (
            unit_number(F.col(name), roles.number_pattern)
            if dtype == "string"
            else F.col(name).try_cast("double")
        )
        for name, dtype in df.dtypes
        if name in roles.unit_text and dtype != "double"
    }
