"""Parse and validate dealer CSV uploads, and use them to update the dealer stock table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.operators.stock import check_headers, update_stock
from lotworth.operators.upload_checks import (
    find_header_mismatches,
    get_issues_per_upload,
    find_type_mismatches,
)
from lotworth.sources.storage import Output, new_shared_path
from lotworth.sources.tables import CAR_COLUMNS, read_table
from lotworth.sources.uploads import split_uploads, parse_upload_rows

log = logging.getLogger(__name__)


def read_uploads_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploads into string columns, mapping each file's fields by its own header.

    Returns one row per ``upload_id`` and ``row_no`` with the twelve car columns. Columns may appear
    in any order. Missing or misspelled columns are null, and unknown columns are ignored.
    """
    return parse_upload_rows(_files(spark, data_dir), CAR_COLUMNS)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's row count and issues: no rows, missing required columns, empty fields.

    Every upload gets a row, even an empty one, so that the dealer can be told what to fix.
    """
    return get_issues_per_upload(_files(spark, data_dir))


def upload_schema_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing columns, unexpected columns and integer type mismatches in each upload.

    Returns one row per upload and column with a ``finding``; a ``type_mismatch`` also includes the
    ``found_type``. Findings point to renamed columns, different delimiters or shifted fields.
    """
    files_df = _files(spark, data_dir)
    return find_header_mismatches(files_df).unionByName(
        find_type_mismatches(files_df), allowMissingColumns=True
    )


def replace_dealer_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite each dealer's rows in the stock table with their latest usable upload.

    An upload is usable if its header contains all critical columns. Writes each upload's validation
    result to ``header_checks`` and the updated table to ``stock``.
    """
    folder = output_dir or new_shared_path(spark, "dealer-stock")
    uploads_df = read_table(spark, data_dir, "dealer_uploads")
    checks_output = Output(spark, f"{folder}/header_checks")
    checks_df = checks_output.replace(check_headers(uploads_df))
    if unusable_count := checks_df.filter(~F.col("usable")).count():
        log.warning(
            "Ignoring %d uploads that lack critical columns: %s",
            unusable_count,
            checks_output.folder,
        )
    return update_stock(f"{folder}/stock", uploads_df, checks_df)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads_df = read_table(spark, data_dir, "dealer_uploads")
    return split_uploads(uploads_df.select("upload_id", "csv_text"))
