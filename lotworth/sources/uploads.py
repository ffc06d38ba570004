"""Parse uploads: entire CSV files stored in the ``csv_text`` column, each with its own header.

Each file is split in the task that reads it, so no text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import with_columns_no_pushdown
from lotworth.functions.csv_fields import field_text, is_blank, split_fields

# Captures the first line and its terminator, skipping any byte-order mark and blank lines.
_FIRST_LINE_PATTERN = r"^\x{FEFF}?+(?: *+\r?+\n)*+([^\n]*+\n?)"


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` (null if the file has none) and ``data_lines``.

    A byte-order mark and blank lines are ignored. Lines end with LF or CRLF.
    """
    text = F.regexp_replace("csv_text", r"^\x{FEFF}", "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: ~is_blank(line))
    columns = {
        "header": F.transform(split_fields(F.get("lines", 0)), field_text),
        "data_lines": F.slice("lines", 2, F.array_size("lines")),
    }
    return (
        with_columns_no_pushdown(uploads, {"lines": lines})
        .withColumns(columns)
        .drop("csv_text", "lines")
    )


def with_header(uploads: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` as ``split_uploads`` does, parsing no other lines."""
    line = F.regexp_replace(
        F.regexp_extract("csv_text", _FIRST_LINE_PATTERN, 1), r"\r?\n\z", ""
    )
    header = F.when(~is_blank(line), F.transform(split_fields(line), field_text))
    return with_columns_no_pushdown(uploads, {"header": header}).drop("csv_text")


def missing_header_columns(columns: Sequence[str]) -> Column:
    """Return the ``columns`` missing from an upload's parsed header, in the given order."""
    return F.array_except(F.lit(list(columns)), F.coalesce("header", F.array()))


def parse_upload_rows(
    uploads: DataFrame, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode split uploads into one row per data line: a 1-based ``row_no`` and string columns.

    Columns are matched by exact header name, using the first occurrence of a duplicate name.
    Missing columns and empty fields are null. With ``keep_empty``, a file without data lines
    produces one row with a null ``row_no``.
    """
    passthrough_cols = [
        name for name in uploads.columns if name not in ("header", "data_lines")
    ]
    field_indexes = F.transform(
        F.lit(list(columns)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    lines = uploads.withColumn("places", field_indexes).select(
        *passthrough_cols,
        "places",
        F.posexplode_outer("data_lines").alias("offset", "line"),
    )
    if not keep_empty:
        lines = lines.filter(F.isnotnull("offset"))
    fields = lines.withColumn("fields", split_fields(F.col("line"))).select(
        *passthrough_cols,
        (F.col("offset") + 1).alias("row_no"),
        *[
            F.get("fields", F.get("places", i)).alias(name)
            for i, name in enumerate(columns)
        ],
    )
    return with_columns_no_pushdown(
        fields, {name: field_text(F.col(name)) for name in columns}
    )
