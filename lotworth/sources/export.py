"""Read the bulk export, delivered either as CSV files or as a table with one row per CSV line."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotworth.functions.columns import (
    with_columns_no_pushdown,
    matching_condition_names,
)
from lotworth.functions.csv_fields import field_text, is_blank, split_fields
from lotworth.functions.numbers import parse_as_type
from lotworth.sources.csv_files import read_text_csv
from lotworth.sources.storage import exists, new_session_path
from lotworth.sources.tables import CAR_COLUMNS, CAR_TYPES, ROW_KEY, read_table

LINES_PER_CHUNK = 500_000
# Reader options for the files written here: treat carriage returns as data, not line endings.
EXPORT_OPTIONS = {"lineSep": "\n"}

_HEADER = ",".join(CAR_COLUMNS)
# Whole lines are written as a single column whose name is the header. All of the CSV writer's
# special characters are set to line feed, which no line contains, so nothing is quoted or escaped.
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\n"),
}


def read_export(
    spark: SparkSession,
    data_dir: str,
    reader: Callable[..., DataFrame] = read_text_csv,
    *,
    keyed: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Read the export with the given CSV reader, as string columns by default.

    Files in ``<data_dir>/listing_csv`` are read in place. If that path does not exist,
    ``export_as_csv`` first writes them from the ``listing_csv_lines`` table, using ``keyed`` and
    ``folder``.
    """
    if exists(spark, csv_dir := f"{data_dir}/listing_csv"):
        return reader(spark, csv_dir)
    return reader(
        spark, export_as_csv(spark, data_dir, keyed, folder), **EXPORT_OPTIONS
    )


def export_as_csv(
    spark: SparkSession, data_dir: str, keyed: bool = False, folder: str | None = None
) -> str:
    """Write the export's data lines to new CSV files and return the output directory.

    Each task writes the lines it reads, which avoids a shuffle and produces evenly sized files
    regardless of the original file sizes. Use ``unpack_export`` to preserve file boundaries.
    With ``keyed``, each line is prefixed with its file ID and line number as ``ROW_KEY``. Without
    ``folder``, the files are kept only for the lifetime of the application.
    """
    folder = folder or new_session_path(spark, "export")
    lines_df = read_table(spark, data_dir, "listing_csv_lines").filter(_is_data_line())
    line = _format_line().alias(_HEADER)
    if keyed:
        row_key = F.concat_ws(":", "file_id", "line_no")
        line = F.concat_ws(",", row_key, "line_text").alias(f"{ROW_KEY},{_HEADER}")
    lines_df.select(line).write.options(**_VERBATIM_CSV_OPTIONS).csv(folder)
    return folder


def unpack_export(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write each export file to its own partition directory, preserving line order.

    Large files are split into chunks that each start with the header, so that no single task has
    to write an entire file.
    """
    chunk_window = Window.partitionBy("file_id", "piece").orderBy("line_no")
    needs_header = (F.row_number().over(chunk_window) == 1) & (F.col("line_no") > 1)
    (
        lines.withColumn("piece", F.floor(F.col("line_no") / lines_per_piece))
        .withColumn(
            "text", F.concat_ws("\n", F.when(needs_header, _HEADER), _format_line())
        )
        .sortWithinPartitions("file_id", "piece", "line_no")
        .select("file_id", "piece", "text")
        .write.partitionBy("file_id", "piece")
        .text(folder)
    )


def exported_file_id(file_path: Column) -> Column:
    """Extract the ``file_id`` partition value from a path written by ``unpack_export``."""
    return F.regexp_extract(file_path, r"/file_id=(-?[0-9]+)/piece=", 1).try_cast(
        "bigint"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that violate the raw schema, each with the first matching reason."""
    data_lines_df = lines.filter(_is_data_line())
    fields_df = with_columns_no_pushdown(
        data_lines_df, {"fields": split_fields(F.col("line_text"))}
    )
    int_columns = {
        name: field_text(F.get("fields", index))
        for index, name in enumerate(CAR_COLUMNS)
        if CAR_TYPES[name] == "int"
    }
    parse_error_flags = {
        name: F.isnotnull(name) & parse_as_type(F.col(name), "int").isNull()
        for name in int_columns
    }
    flagged_df = with_columns_no_pushdown(
        fields_df.withColumns(int_columns), parse_error_flags
    )
    field_count = F.array_size("fields")
    reason = (
        F.when(field_count < len(CAR_COLUMNS), "too_few_fields")
        .when(field_count > len(CAR_COLUMNS), "too_many_fields")
        .when(F.greatest(*int_columns), "bad_integer")
    )
    return flagged_df.filter(reason.isNotNull()).select(
        "file_id",
        "line_no",
        reason.alias("reason"),
        field_count.alias("field_count"),
        matching_condition_names({name: F.col(name) for name in int_columns}).alias(
            "bad_columns"
        ),
        "line_text",
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & ~is_blank(F.col("line_text"))


def _format_line() -> Column:
    """Format ``line_text`` for writing to a CSV file.

    The CSV reader treats a line of only tabs or control characters as blank. Appending an empty
    second field prevents this without changing any value.
    """
    line = F.col("line_text")
    misread_as_blank = (line < "!") & line.rlike(r"^[\x00-\x20]++\z") & ~is_blank(line)
    return F.when(misread_as_blank, F.concat(line, F.lit(","))).otherwise(line)
