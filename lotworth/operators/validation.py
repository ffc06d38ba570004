"""Data quality checks. All checks on a table run in a single aggregation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import (
    aggregate_and_unpivot,
    floating_columns,
    null_count,
)
from lotworth.roles import CAR_ROLES, ColumnRoles

log = logging.getLogger(__name__)

# Message templates for the three issue types.
EMPTY_MESSAGE = "DataFrame is empty"
MISSING_MESSAGE = "Missing columns: ['%s']"
NULLS_MESSAGE = "Column '%s' has %d null values"


class DataQualityError(ValueError):
    """Raised when a table is unusable for training or fails strict validation."""


@dataclass(frozen=True)
class ValidationResult:
    """A table's row count, missing required columns, and null counts for those present."""

    total_rows: int
    missing_columns: list[str]
    null_counts: dict[str, int]

    @property
    def issues(self) -> list[str]:
        """The issue messages. ``build_issue_messages`` is the equivalent column expression."""
        if not self.total_rows:
            return [EMPTY_MESSAGE]
        null_messages = [
            NULLS_MESSAGE % (name, n) for name, n in self.null_counts.items() if n
        ]
        if not self.missing_columns:
            return null_messages
        return [MISSING_MESSAGE % "', '".join(self.missing_columns), *null_messages]

    def report(self, strict: bool = False) -> ValidationResult:
        """Log each issue as a warning. If ``strict``, any issue also raises ``DataQualityError``."""
        for issue in self.issues:
            log.warning("Data quality: %s", issue)
        if strict and self.issues:
            raise DataQualityError("; ".join(self.issues))
        return self

    def as_dict(self) -> dict:
        return {"total_rows": self.total_rows, "issues": self.issues}


def validate(df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> ValidationResult:
    """Check that the table is not empty and its required columns are present and non-null."""
    present_columns = [name for name in roles.required if name in df.columns]
    missing_columns = [name for name in roles.required if name not in present_columns]
    total_rows, *null_counts = df.agg(
        F.count("*"), *map(null_count, present_columns)
    ).first()
    return ValidationResult(
        total_rows, missing_columns, dict(zip(present_columns, null_counts))
    )


def build_issue_messages(
    total_rows: Column, missing_columns: Column, null_counts: Mapping[str, Column]
) -> Column:
    """Build ``ValidationResult.issues`` as an array column, to validate many groups in one query."""
    missing_message = F.format_string(
        MISSING_MESSAGE, F.array_join(missing_columns, "', '")
    )
    issues = [F.when(F.array_size(missing_columns) > 0, missing_message)]
    for name, count in null_counts.items():
        null_message = F.format_string(NULLS_MESSAGE, F.lit(name), count)
        issues.append(
            F.when((count > 0) & ~F.array_contains(missing_columns, name), null_message)
        )
    return F.when(total_rows == 0, F.lit([EMPTY_MESSAGE])).otherwise(
        F.array_compact(F.array(*issues))
    )


def check_columns(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return the actual type, null and NaN counts, and most severe status of each expected column.

    ``status`` precedence is ``missing``, ``type_mismatch``, ``has_gaps``, then ``ok``.
    """
    actual_types = dict(df.dtypes)
    float_columns = floating_columns(df)
    checks = []
    for name, expected_type in expected_types.items():
        num_nulls = (
            null_count(name) if name in actual_types else F.lit(None).cast("bigint")
        )
        num_nans = F.count_if(F.isnan(name)) if name in float_columns else num_nulls * 0
        if actual_types.get(name) == expected_type:
            status = F.when(num_nulls + num_nans > 0, "has_gaps").otherwise("ok")
        else:
            status = F.lit("type_mismatch" if name in actual_types else "missing")
        checks.append(
            {
                "column_name": F.lit(name),
                "expected_type": F.lit(expected_type),
                "found_type": F.lit(actual_types.get(name)).cast("string"),
                "row_count": F.count("*"),
                "null_count": num_nulls,
                "nan_count": num_nans,
                "status": status,
            }
        )
    return aggregate_and_unpivot(df, checks)
