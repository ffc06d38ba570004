"""Training pipeline: clean, validate, index, split, fit and evaluate in one scan of the raw data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted
from lotworth.functions.linear import DEFAULT_SETTINGS, FitSettings, Metrics
from lotworth.operators.cells import PART, CellLayout, prepare_rows
from lotworth.operators.cleaning import FEATURED, STAGE_COLUMN
from lotworth.operators.model import PriceModel
from lotworth.operators.splits import TEST, TRAIN, random_side, with_row_key
from lotworth.operators.summary import Summary, summarize_prepared
from lotworth.operators.validation import ValidationResult
from lotworth.roles import CAR_ROLES, ColumnRoles
from lotworth.sources.storage import ScratchFolder, stored
from lotworth.sources.tables import ROW_KEY, create_small_df


@dataclass(frozen=True)
class TrainingRun:
    """The results of a training run.

    Attributes:
        raw: The input DataFrame.
        rows: The converted input, with each row's stage and split.
        summary: The aggregated moments, which can be reused to fit more models.
        validation: The validation result for the cleaned rows.
        model: The fitted model, or None if the training set is empty.
        train_metrics: Evaluation metrics on the training set.
        metrics: Evaluation metrics on the test set.
    """

    raw: DataFrame
    rows: DataFrame
    summary: Summary
    validation: ValidationResult
    model: PriceModel | None
    train_metrics: Metrics
    metrics: Metrics

    def test_predictions(self) -> DataFrame:
        """Return the test rows used for ``metrics``, with index columns and ``prediction``."""
        if self.model is None:
            raise ValueError("The run had no training rows, so it has no model")
        is_test_row = (F.col(STAGE_COLUMN) == FEATURED) & (F.col(PART) == TEST)
        return self.model.transform(self.rows.filter(is_test_row))

    def describe(self) -> str:
        """Format the run's counts, issues and test metrics as a text report."""
        return describe_outcome(
            {
                field_ddl.split()[0]: value
                for field_ddl, value in self._outcome().items()
            }
        )

    def to_table(self) -> DataFrame:
        """Return a single-row DataFrame of counts, issues, coefficients and metrics."""
        fields = self._outcome()
        return create_small_df(
            self.raw.sparkSession, [list(fields.values())], ", ".join(fields)
        )

    def _outcome(self) -> dict[str, object]:
        model = self.model
        train_metrics = self.train_metrics
        test_metrics = self.metrics
        return {
            "raw_rows bigint": self.summary.raw_rows,
            "cleaned_rows bigint": self.validation.total_rows,
            "issues array<string>": self.validation.issues,
            "feature_count int": len(self.summary.roles.features),
            "featured_rows bigint": train_metrics.row_count + test_metrics.row_count,
            "train_rows bigint": train_metrics.row_count,
            "test_rows bigint": test_metrics.row_count,
            "intercept double": model and model.intercept,
            "coefficients array<double>": model and model.coefficients,
            "train_rmse double": train_metrics.rmse,
            "rmse double": test_metrics.rmse,
            "r2 double": test_metrics.r2,
        }


def describe_outcome(run: Mapping[str, Any]) -> str:
    """Format a row from ``TrainingRun.to_table`` as a text report."""
    lines = [
        f"Cleaned rows: {run['cleaned_rows']} of {run['raw_rows']}",
        f"Issues: {'; '.join(run['issues']) or 'none'}",
        f"Features: {run['feature_count']}",
        f"Training rows: {run['train_rows']}",
        f"Test rows: {run['test_rows']}",
        f"RMSE: {_format_decimal(run['rmse'], 2)}",
        f"R-squared: {_format_decimal(run['r2'], 4)}",
    ]
    return "\n".join(lines)


def train(
    raw_df: DataFrame,
    roles: ColumnRoles = CAR_ROLES,
    side: Column | None = None,
    settings: FitSettings = DEFAULT_SETTINGS,
    *,
    train_only_vocabulary: bool = False,
    strict: bool = False,
    store_rows: bool | ScratchFolder = False,
) -> TrainingRun:
    """Fit a model on the training split of the raw data and evaluate it on the test split.

    Args:
        raw_df: Uncleaned input, with typed or string columns.
        roles: The role of each column, such as label or feature.
        side: Split expression: ``keyed_side`` over the cleaned rows, or ``random_side`` if the
            input comes from ``with_row_key``. Defaults to a random 80/20 split.
        settings: Regularization parameters and the iteration limit.
        train_only_vocabulary: Fit category indexes on the training split only, to avoid leakage.
        strict: Raise ``DataQualityError`` on validation issues instead of only logging warnings.
        store_rows: Materialize the rows in shared storage, or in the given scratch folder, so
            that later reads do not parse the input again.
    """
    keyed_df, side = (
        (with_row_key(raw_df), random_side()) if side is None else (raw_df, side)
    )
    raw_df = raw_df.drop(ROW_KEY)
    if store_rows:
        materialize = stored if store_rows is True else store_rows.store
        with_raw_df = keyed_df.withColumn(
            "_raw", F.struct(*map(quoted, raw_df.columns))
        )
        materialized_df = materialize(
            prepare_rows(with_raw_df, roles, side).drop(ROW_KEY)
        )
        raw_df = materialized_df.select("_raw.*")
        prepared_df = materialized_df.drop("_raw")
    else:
        prepared_df = prepare_rows(keyed_df, roles, side).drop(ROW_KEY)
    summary = summarize_prepared(prepared_df, CellLayout.of(raw_df, roles))
    if train_only_vocabulary:
        summary = summary.with_vocabulary_of(TRAIN)
    validation = summary.validation.report(strict)
    model = summary.model(summary.fit(summary.moments([TRAIN]), settings))
    train_metrics, test_metrics = (
        summary.evaluate(model, split) for split in (TRAIN, TEST)
    )
    return TrainingRun(
        raw_df, prepared_df, summary, validation, model, train_metrics, test_metrics
    )


def _format_decimal(value: float | None, decimal_places: int) -> str:
    return "undefined" if value is None else f"{value:.{decimal_places}f}"
