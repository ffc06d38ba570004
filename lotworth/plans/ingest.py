"""Ingest listings from the bulk CSV export and the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession

from lotworth.operators.changes import CdcTable
from lotworth.operators.cleaning import clean
from lotworth.operators.validation import validate
from lotworth.plans.market import to_change_records, read_listings
from lotworth.sources.csv_files import infer_schema, read_inferred_csv, read_typed_csv
from lotworth.sources.export import find_malformed_lines, read_export
from lotworth.sources.storage import Output, new_shared_path
from lotworth.sources.tables import CAR_COLUMNS, read_table


def read_csv_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with the declared raw schema, keeping all rows and nulling invalid values.

    Returns one row per data line, with the twelve car columns mapped by position. Missing fields
    are null and extra fields are ignored. Values are not trimmed, and neither ``5.0`` nor a padded
    number parses as an integer.
    """
    return read_export(spark, data_dir, read_typed_csv)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the export's schema from all values, so one nonconforming value widens a column's type.

    Returns one row per column, with a ``data_type`` of int, bigint, double or string. A numeric
    column inferred as string contains values that a declared schema would set to null.
    """
    return infer_schema(read_export(spark, data_dir))


def read_csv_with_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with an inferred schema, for exploring new files.

    Returns one row per data line. No value becomes null, but double columns lose precision beyond
    fifteen digits and out-of-range values overflow to infinity. The files are read twice: once to
    infer the schema and once to load the rows.
    """
    return read_export(spark, data_dir, read_inferred_csv)


def malformed_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine lines that have the wrong field count or an invalid integer.

    Returns the quarantined records so that the sender can fix them: ``file_id``, ``line_no``,
    ``reason``, ``field_count``, ``bad_columns`` and the raw line.
    """
    quarantine = Output(spark, output_dir or new_shared_path(spark, "malformed-lines"))
    return quarantine.replace(
        find_malformed_lines(read_table(spark, data_dir, "listing_csv_lines"))
    )


def load_clean_table_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the export and overwrite the typed output table. Validation issues are only warnings.

    Validation reads the written table, so the CSV files are parsed only once.
    """
    table = Output(spark, output_dir or new_shared_path(spark, "cleaned-export"))
    written_df = table.replace(clean(read_export(spark, data_dir)))
    validate(written_df).report()
    return written_df


def merge_listing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the CDC feed of inserts, updates and deletes into the stored raw listings.

    The table is created from the listings if it does not exist. The latest change per listing wins
    regardless of arrival order, so the merge is idempotent. Returns the uncleaned table with the
    last ``change_id`` applied to each listing, if any.
    """
    table = CdcTable(
        spark, output_dir or new_shared_path(spark, "listings"), "listing_id"
    )
    table.create_if_absent(
        read_listings(spark, data_dir).select("listing_id", *CAR_COLUMNS)
    )
    table.merge(to_change_records(read_table(spark, data_dir, "listing_changes")))
    return table.read()
