"""Per-upload validation. ``files_df`` is the output of ``split_uploads``, with an ``upload_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot, null_count
from lotworth.functions.numbers import infer_data_type
from lotworth.operators.validation import build_issue_messages
from lotworth.roles import CAR_ROLES
from lotworth.sources.tables import CAR_COLUMNS
from lotworth.sources.uploads import missing_header_columns, parse_upload_rows


def get_issues_per_upload(files_df: DataFrame) -> DataFrame:
    """Return ``total_rows`` and ``issues`` per upload, using the table-level validation messages."""
    required_columns = CAR_ROLES.required
    total_rows = F.count("row_no")
    issues = build_issue_messages(
        total_rows, F.col("missing"), {c: null_count(c) for c in required_columns}
    )
    header_checks_df = files_df.withColumn(
        "missing", missing_header_columns(required_columns)
    )
    return (
        parse_upload_rows(header_checks_df, required_columns, keep_empty=True)
        .groupBy("upload_id", "missing")
        .agg(total_rows.alias("total_rows"), issues.alias("issues"))
        .drop("missing")
    )


def find_header_mismatches(files_df: DataFrame) -> DataFrame:
    """Return one row per ``missing`` or ``unexpected`` column in each upload that has a header."""
    columns_by_finding = F.create_map(
        F.lit("missing"),
        missing_header_columns(CAR_COLUMNS),
        F.lit("unexpected"),
        F.array_except(F.array_compact("header"), F.lit(list(CAR_COLUMNS))),
    )
    findings = F.explode(F.when(F.isnotnull("header"), columns_by_finding)).alias(
        "finding", "names"
    )
    return files_df.select("upload_id", findings).select(
        "upload_id", F.explode("names").alias("column_name"), "finding"
    )


def find_type_mismatches(files_df: DataFrame) -> DataFrame:
    """Return each upload's integer columns whose inferred ``found_type`` is wider than int."""
    integer_columns = CAR_ROLES.whole_numbers
    type_checks = (
        {"column_name": F.lit(c), "found_type": infer_data_type(F.col(c))}
        for c in integer_columns
    )
    return (
        aggregate_and_unpivot(
            parse_upload_rows(files_df, integer_columns), type_checks, by=["upload_id"]
        )
        .filter(F.col("found_type") != "int")
        .withColumn("finding", F.lit("type_mismatch"))
    )
