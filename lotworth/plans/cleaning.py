"""Jobs that profile and clean the raw listings and report on dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from lotworth.functions.dates import utc_month
from lotworth.operators.accounting import (
    count_dropped_rows_by_group,
    compare_null_counts,
    count_rows_by_stage,
)
from lotworth.operators.cleaning import dropped_rows, parse_units
from lotworth.operators.profiling import preview, profile_unit_formats
from lotworth.plans.market import (
    read_cleaned_listings,
    listing_split_label,
    read_listings,
)
from lotworth.roles import CAR_ROLES
from lotworth.sources.storage import Output, new_shared_path
from lotworth.sources.tables import CAR_COLUMNS


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten raw listings with the lowest ids, regardless of storage layout."""
    return preview(
        read_listings(spark, data_dir).select("listing_id", *CAR_COLUMNS),
        ["listing_id"],
    )


def parse_unit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's mileage, engine size and power as numbers, or null if unparseable.

    Uses the first sequence of digits and dots. Units are not converted and no rows are dropped.
    """
    return parse_units(read_listings(spark, data_dir)).select(
        "listing_id", *CAR_ROLES.unit_text
    )


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that have all critical values, with unit strings parsed as numbers.

    The critical columns are year, price, kilometres, mileage, engine and power. Nothing else is
    cleaned: reposted duplicates, placeholder numbers, and null names, categories and seats remain.
    """
    return read_cleaned_listings(spark, data_dir).select("listing_id", *CAR_COLUMNS)


def dropped_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw listings dropped by cleaning and return their invalid columns.

    Returns one row per dropped listing. ``null_columns`` lists the null critical columns and
    ``unreadable_columns`` the unparseable ones. The quarantine table also keeps the raw values.
    """
    quarantine = Output(spark, output_dir or new_shared_path(spark, "dropped-listings"))
    dropped_df = quarantine.replace(dropped_rows(read_listings(spark, data_dir)))
    return dropped_df.select("listing_id", "null_columns", "unreadable_columns")


def unit_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unit string formats to find those that fail to parse or parse incorrectly.

    Returns one row per column and format pattern (``form``), such as ``#,# CC``, with the number
    of matching values, the number that parse, and the range of the parsed values.
    """
    return profile_unit_formats(read_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column before and after cleaning, in a single scan.

    Returns one row per column. ``passed`` is true if no nulls remain after cleaning.
    """
    return compare_null_counts(read_listings(spark, data_dir))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by outcome: dropped, skipped, training set or test set.

    Returns one row of counts that reconcile with the input row count, to catch silent data loss.
    Cleaning drops listings; feature assembly skips cleaned listings with null seats.
    """
    return count_rows_by_stage(read_listings(spark, data_dir), listing_split_label())


def monthly_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report excluded listings and the fraction usable for training, by month and seller type.

    Months are in UTC, and null months and seller types form their own groups. A drop in
    ``usable_share`` shows when and where source data quality degraded.
    """
    month = utc_month("listed_at").alias("listed_month")
    return count_dropped_rows_by_group(
        read_listings(spark, data_dir), by=[month, "seller_type"]
    )
