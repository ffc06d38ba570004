"""Compute the sufficient statistics for training in a single scan of the raw data.

A category's index depends on the whole table, so it is unknown during the scan. The rows are
therefore aggregated into *cells*, one per combination of raw categories, that hold counts,
means and covariances. Everything else is derived from the cells: row counts, validation, the
vocabulary and, since an index is constant within a cell, the exact moments of all features.

Frequent combinations are pre-aggregated before the shuffle, and the cells stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import null_count, add_missing_columns
from lotworth.functions.moments import moment_aggregates, pool_moments
from lotworth.operators.cleaning import STAGE_COLUMN, with_stage
from lotworth.operators.validation import DataQualityError
from lotworth.roles import ColumnRoles

PART, NULLS = "_part", "_nulls"


def prepare_rows(
    raw_df: DataFrame, roles: ColumnRoles, part: Column | None = None
) -> DataFrame:
    """Parse and cast all rows of a batch or streaming input, adding ``STAGE_COLUMN`` and ``PART``.

    ``part`` is a low-cardinality expression over the typed rows, such as a split, fold or month.
    Rows where it is null contribute to the counts and vocabulary, but are excluded from fitting.

    Raises ``DataQualityError`` if the label or a critical column is missing, as cleaning needs
    them. Any other missing column is treated as all null and left for validation to report.
    """
    if missing_columns := sorted({roles.label, *roles.critical} - set(raw_df.columns)):
        raise DataQualityError(f"Cannot train without the columns {missing_columns}")
    staged_df = with_stage(
        add_missing_columns(raw_df, roles.numeric + roles.categorical), roles
    )
    return staged_df.withColumn(PART, F.lit("all") if part is None else part)


@dataclass(frozen=True)
class CellLayout:
    """The grouping columns and statistics stored in each cell.

    Attributes:
        roles: The columns to group by and to aggregate.
        checked: The required columns present in the input. Their nulls are counted.
        extra_labels: Additional columns to aggregate, for use as alternative labels.
    """

    roles: ColumnRoles
    checked: tuple[str, ...]
    extra_labels: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, raw_df: DataFrame, roles: ColumnRoles, extra_labels: Sequence[str] = ()
    ) -> CellLayout:
        checked = tuple(name for name in roles.required if name in raw_df.columns)
        return cls(roles, checked, tuple(extra_labels))

    @property
    def measured(self) -> tuple[str, ...]:
        """The variables whose moments are stored in each cell."""
        return (*self.roles.numeric, self.roles.label, *self.extra_labels)

    @property
    def variables(self) -> tuple[str, ...]:
        """The variables whose moments are stored in merged cells."""
        return (*self.measured, *self.roles.indexes)

    def narrow(self, prepared_df: DataFrame) -> DataFrame:
        """Select only the columns needed to aggregate prepared rows into cells."""
        columns = (
            STAGE_COLUMN,
            PART,
            *self.roles.categorical,
            *self.measured,
            *self.checked,
        )
        return prepared_df.select(*dict.fromkeys(columns))

    def aggregate(self, prepared_df: DataFrame) -> DataFrame:
        """Aggregate prepared rows into cells."""
        null_counts = F.struct(*[null_count(name).alias(name) for name in self.checked])
        grouped = prepared_df.groupBy(STAGE_COLUMN, PART, *self.roles.categorical)
        return grouped.agg(null_counts.alias(NULLS), *moment_aggregates(self.measured))

    def merge(self, indexed_cells: DataFrame, by: Sequence[str]) -> DataFrame:
        """Merge cells that already have index columns, grouping by stage, part and ``by``."""
        null_counts = F.struct(
            *[F.sum(F.col(NULLS)[name]).alias(name) for name in self.checked]
        )
        keys = [STAGE_COLUMN, PART, *by]
        return pool_moments(
            indexed_cells,
            keys,
            len(self.measured),
            self.roles.indexes,
            null_counts.alias(NULLS),
        )
