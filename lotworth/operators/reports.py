"""Publish the model and evaluation reports of a training run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted
from lotworth.operators.cells import PART
from lotworth.operators.cleaning import DROPPED, FEATURED, STAGE_COLUMN
from lotworth.operators.evaluation import residuals
from lotworth.operators.features import add_features
from lotworth.operators.profiling import preview, profile, schema_table
from lotworth.operators.training import TrainingRun, describe_outcome
from lotworth.sources.storage import Output, exists, write_tables
from lotworth.sources.tables import create_small_df

log = logging.getLogger(__name__)

RAW_PREVIEW_ROWS = 10
FEATURED_PREVIEW_ROWS = 5
RESIDUAL_PREVIEW_ROWS = 10

_MAX_CELL_CHARS = 30
_NULLS_SCHEMA = "column_name string, nulls bigint, passed boolean"


def publish_run(run: TrainingRun, folder: str) -> str:
    """Overwrite ``<folder>/reports`` and ``<folder>/model``, and return the model path.

    The reports are the tables ``schema``, ``raw_preview``, ``featured_preview``, ``profile``,
    ``null_counts``, ``summary``, ``coefficients`` and ``residuals``. A run without a model skips
    the last two and keeps the previously saved model. Train with ``store_rows``; otherwise the
    previews, the profile and the residuals each re-parse the input.
    """
    spark = run.raw.sparkSession
    model_path = f"{folder}/model"
    tables = {name: df.coalesce(1) for name, df in _build_overview_reports(run).items()}
    if run.model:
        tables["coefficients"] = run.model.coefficient_table(spark).coalesce(1)
        tables["residuals"] = _build_residuals_report(run)
    with Output(spark, f"{folder}/reports").publishing() as path:
        write_tables(tables, path)
    if run.model:
        log.info("Coefficients: %s", run.model.fit.terms)
        run.model.save(spark, model_path)
    return model_path


def describe_published_run(spark: SparkSession, folder: str) -> str:
    """Format the latest reports that ``publish_run`` wrote to ``folder`` as human-readable text."""
    path = Output(spark, f"{folder}/reports").current().path

    def read_report(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}")

    alert = F.format_string("ALERT: %d nulls", "nulls")
    check_status = F.when(F.col("passed"), "OK").otherwise(alert).alias("check")
    sections = {
        "Schema": read_report("schema"),
        "Raw rows": read_report("raw_preview"),
        "Featured rows": read_report("featured_preview"),
        "Profile of the cleaned rows": read_report("profile"),
        "Required columns": read_report("null_counts").select(
            "column_name", check_status
        ),
    }
    model_path = "none, as there were no training rows"
    if exists(spark, f"{path}/residuals"):
        model_path = f"{folder}/model"
        sections["Coefficients"] = read_report("coefficients")
        sample_df = _sample_rows(read_report("residuals"), RESIDUAL_PREVIEW_ROWS)
        sections[f"Residuals of test rows; all are in {path}/residuals"] = sample_df
    formatted_sections = [
        f"== {title} ==\n{_format_table(df)}" for title, df in sections.items()
    ]
    summary = describe_outcome(read_report("summary").first().asDict())
    return "\n\n".join(
        [*formatted_sections, f"== Summary ==\n{summary}\nModel: {model_path}"]
    )


def _format_table(df: DataFrame) -> str:
    """Collect a small DataFrame and format it as a text table with aligned columns."""

    def format_cell(value: object) -> str:
        if isinstance(value, list):
            return f"[{', '.join(map(format_cell, value))}]"
        if isinstance(value, float):
            return f"{value:.4f}".rstrip("0").rstrip(".")
        text = "null" if value is None else repr(str(value))[1:-1]
        return (
            text
            if len(text) <= _MAX_CELL_CHARS
            else f"{text[: _MAX_CELL_CHARS - 3]}..."
        )

    cells = [
        df.columns,
        *([format_cell(value) for value in row] for row in df.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in cells)


def _build_overview_reports(run: TrainingRun) -> dict[str, DataFrame]:
    """Build the small report tables that do not require a model."""
    spark = run.raw.sparkSession
    roles = run.summary.roles
    stage = F.col(STAGE_COLUMN)
    features_df = add_features(
        run.rows.filter(stage == FEATURED), run.summary.vocabulary, roles
    )
    vectors_df = features_df.select("features", roles.label)
    null_checks = [
        (name, count, count == 0) for name, count in run.validation.null_counts.items()
    ]
    return {
        "schema": schema_table(run.raw),
        "raw_preview": _sample_rows(run.raw, RAW_PREVIEW_ROWS),
        "featured_preview": _sample_rows(vectors_df, FEATURED_PREVIEW_ROWS),
        "profile": profile(run.rows.filter(stage != DROPPED).drop(STAGE_COLUMN, PART)),
        "null_counts": create_small_df(spark, null_checks, _NULLS_SCHEMA),
        "summary": run.to_table(),
    }


def _build_residuals_report(run: TrainingRun) -> DataFrame:
    """Return test residuals along with the columns the model does not use, such as the name."""
    roles = run.summary.roles
    model_cols = (roles.label, *roles.numeric, *roles.categorical)
    passthrough_cols = [
        quoted(name) for name in run.raw.columns if name not in model_cols
    ]
    return residuals(run.test_predictions(), roles.label, keep=passthrough_cols)


def _sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample that is independent of partitioning and row order.

    Rows are ordered by hash because ordering by value would favor rows with nulls.
    """
    columns = [quoted(name) for name in df.columns]
    return preview(df, [F.xxhash64(*columns), *columns], size)
