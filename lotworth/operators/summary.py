"""Compute row counts, validation results, model fits and metrics from pre-aggregated cells.

Only one row of moments per split, such as train or test, is collected to the driver. Any number
of models can then be fitted and evaluated without rescanning the table.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotworth.functions.linear import (
    DEFAULT_SETTINGS,
    FitSettings,
    LinearFit,
    Metrics,
    fit_linear,
    compute_metrics,
)
from lotworth.functions.moments import COUNT, Moments
from lotworth.operators.cells import NULLS, PART, CellLayout, prepare_rows
from lotworth.operators.cleaning import DROPPED, FEATURED, STAGE_COLUMN
from lotworth.operators.model import PriceModel
from lotworth.operators.validation import DataQualityError, ValidationResult
from lotworth.operators.vocabulary import Vocabulary, fit_vocabulary
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.session import configured
from lotworth.sources.storage import ScratchFolder, checkpoint_rows

# A cell's aggregation buffer exceeds Spark's default field limit for whole-stage codegen.
_WIDE_CODEGEN_CONF = {"spark.sql.codegen.maxFields": "200"}


class Summary:
    """Sufficient statistics for counting, validating, fitting and evaluating on a table.

    ``cells`` is read more than once, so it must be materialized or cached. ``vocabulary``
    defaults to one fitted on all cleaned rows.
    """

    def __init__(
        self, cells: DataFrame, layout: CellLayout, vocabulary: Vocabulary | None = None
    ) -> None:
        self.spark = cells.sparkSession
        self.cells = cells
        self.layout = layout
        self.roles = layout.roles
        self.vocabulary = vocabulary or self._vocabulary_of(cells)

    def with_vocabulary(self, vocabulary: Vocabulary) -> Summary:
        """Return a summary of the same data, indexed with the given vocabulary."""
        return Summary(self.cells, self.layout, vocabulary)

    def with_vocabulary_of(self, part: Hashable) -> Summary:
        """Return a summary reindexed with a vocabulary fitted on one split's cleaned rows."""
        return self.with_vocabulary(
            self._vocabulary_of(self.cells.filter(F.col(PART) == part))
        )

    def pooled_by(self, *categorical_columns: str) -> DataFrame:
        """Aggregate the moments of all variables by stage, split and the given columns."""
        return self.layout.merge(self.vocabulary.index(self.cells), categorical_columns)

    @property
    def raw_rows(self) -> int:
        return sum(row[COUNT] for row in self._totals)

    @property
    def validation(self) -> ValidationResult:
        """The validation result for the cleaned rows."""
        cleaned_totals = [row for row in self._totals if row[STAGE_COLUMN] != DROPPED]
        checked_columns = self.layout.checked
        return ValidationResult(
            total_rows=sum(row[COUNT] for row in cleaned_totals),
            missing_columns=[
                name for name in self.roles.required if name not in checked_columns
            ],
            null_counts={
                name: sum(row[NULLS][name] for row in cleaned_totals)
                for name in checked_columns
            },
        )

    @cached_property
    def parts(self) -> dict[Hashable, Moments]:
        """The moments of ``FEATURED`` rows by split, omitting splits that have none."""
        moments_by_split = {
            row[PART]: Moments.from_row(row, self.layout.variables)
            for row in self._featured
        }
        if overflowed_columns := sorted(
            {
                name
                for moments in moments_by_split.values()
                for name in moments.overflowed
            }
        ):
            raise DataQualityError(
                f"The values of {overflowed_columns} are too large to fit a model on"
            )
        return moments_by_split

    def moments(self, splits: Iterable[Hashable] | None = None) -> Moments:
        """Merge the moments of the given splits (all splits by default)."""
        selected_splits = self.parts if splits is None else splits
        split_moments = (
            self.parts[split] for split in selected_splits if split in self.parts
        )
        return sum(split_moments, start=Moments.empty(self.layout.variables))

    def fit(
        self,
        moments: Moments,
        settings: FitSettings = DEFAULT_SETTINGS,
        features: Sequence[str] | None = None,
    ) -> LinearFit | None:
        """Regress the label on ``features`` (all by default); return None if there are no rows."""
        selected_features = self.roles.features if features is None else features
        return fit_linear(moments, selected_features, self.roles.label, settings)

    def model(self, fit: LinearFit | None) -> PriceModel | None:
        """Build a ``PriceModel`` for scoring and saving from a fit on all features."""
        return fit and PriceModel(
            self.roles, self.vocabulary, fit.intercept, fit.coefficients
        )

    def evaluate(self, model: PriceModel | None, part: Hashable) -> Metrics:
        """Evaluate a model on one split, using the model's own vocabulary."""
        if model is None:
            return compute_metrics(None, self.moments([part]))
        has_same_vocabulary = model.vocabulary == self.vocabulary
        summary = (
            self if has_same_vocabulary else self.with_vocabulary(model.vocabulary)
        )
        return compute_metrics(model.fit, summary.moments([part]))

    @cached_property
    def _totals(self) -> list[Row]:
        return self.pooled_by().collect()

    @property
    def _featured(self) -> list[Row]:
        return [
            row
            for row in self._totals
            if row[STAGE_COLUMN] == FEATURED and row[PART] is not None
        ]

    def _vocabulary_of(self, cells: DataFrame) -> Vocabulary:
        cleaned_cells = cells.filter(F.col(STAGE_COLUMN) != DROPPED)
        return fit_vocabulary(cleaned_cells, self.roles.categorical, weight=COUNT)


def summarize(
    raw: DataFrame,
    roles: ColumnRoles = CAR_ROLES,
    part: Column | None = None,
    extra_labels: Mapping[str, Column] | None = None,
) -> Summary:
    """Aggregate the raw data by the split expression ``part`` in one scan; see ``prepare_rows``.

    ``extra_labels`` maps alternative label names to expressions over the converted rows.
    """
    prepared_df = prepare_rows(raw, roles, part).withColumns(dict(extra_labels or {}))
    return summarize_prepared(
        prepared_df, CellLayout.of(raw, roles, list(extra_labels or {}))
    )


@contextmanager
def summary_with_rows(
    raw: DataFrame, roles: ColumnRoles = CAR_ROLES, part: Column | None = None
) -> Iterator[tuple[Summary, DataFrame]]:
    """Yield the summary and the indexed ``FEATURED`` rows, for callers that need row-level data.

    The input is parsed once and staged as column-pruned Parquet, which is deleted on exit.
    """
    layout = CellLayout.of(raw, roles)
    with ScratchFolder(raw.sparkSession) as scratch:
        prepared_df = scratch.store(layout.narrow(prepare_rows(raw, roles, part)))
        summary = summarize_prepared(prepared_df, layout)
        yield summary, summary.vocabulary.index(
            prepared_df.filter(F.col(STAGE_COLUMN) == FEATURED)
        )


def summarize_prepared(prepared_df: DataFrame, layout: CellLayout) -> Summary:
    """Aggregate prepared rows into cells and checkpoint them to shared storage."""
    with configured(prepared_df.sparkSession, _WIDE_CODEGEN_CONF):
        cells = checkpoint_rows(layout.aggregate(prepared_df))
    return Summary(cells, layout)
