"""Data quality jobs: listing validation, profiling and request drift detection."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.operators.cleaning import clean, parse_units
from lotworth.operators.drift import category_drift, numeric_drift
from lotworth.operators.profiling import profile
from lotworth.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    frequent_values,
)
from lotworth.operators.validation import check_columns, validate
from lotworth.plans.market import (
    read_cleaned_listings,
    read_listings,
    read_listings_as_stored,
    deduplicate_requests,
    read_requests,
)
from lotworth.roles import CAR_ROLES
from lotworth.sources.tables import CAR_COLUMNS, create_small_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# 0.5%, minus a margin for the error of the approximate counts.
FREQUENT_SHARE = 0.0045


def validation_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cleaned listings. Validation issues never fail the job.

    Returns one row with the row count and ``issues``, which reports either an empty table or the
    missing required columns followed by those with nulls. Cleaning does not drop rows because of
    a missing column, so the column is reported instead of being masked by an empty result.
    """
    raw_df = read_listings_as_stored(spark, data_dir)
    critical_columns = tuple(
        name for name in CAR_ROLES.critical if name in raw_df.columns
    )
    report = validate(
        clean(raw_df, replace(CAR_ROLES, critical=critical_columns))
    ).report()
    schema = "total_rows bigint, issues array<string>"
    return create_small_df(spark, [(report.total_rows, report.issues)], schema)


def request_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the request files against their declared schema, checking types, nulls and NaNs.

    Returns one row per declared column with a ``status`` of missing, type_mismatch, has_gaps or ok.
    """
    raw_df = spark.read.parquet(f"{data_dir}/price_requests.parquet")
    return check_columns(raw_df, dict(read_requests(spark, data_dir).dtypes))


def profile_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of each cleaned column.

    Returns one row per car column. Numeric statistics keep a numeric type, and string columns
    report their range in ``min_text`` and ``max_text``.
    """
    return profile(read_cleaned_listings(spark, data_dir).select(*CAR_COLUMNS))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each cleaned numeric column to reveal skew and placeholder values.

    Returns one row per column and entry in ``PERCENTILES``. Each ``estimate`` is an actual column
    value with a relative rank error below 0.1%.
    """
    columns = [CAR_ROLES.label, *CAR_ROLES.numeric]
    long_df = read_cleaned_listings(spark, data_dir).unpivot(
        [], columns, "column_name", "value"
    )
    groups_df = create_small_df(
        spark, [[name] for name in columns], "column_name string"
    )
    return approx_quantiles(long_df, groups_df, F.col("value"), PERCENTILES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, to size vocabularies in advance.

    Returns one row per car column. ``value_count`` is exact, and ``distinct_estimate`` is typically
    within 1%.
    """
    return approx_distinct(read_listings(spark, data_dir).select(*CAR_COLUMNS))


def frequent_car_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the car names that make up at least 0.5% of the listings, with approximate counts.

    These are the hot keys of any job that groups by name. The error in ``count_estimate`` is well
    below 0.1% of ``total_rows``, the number of raw listings with a non-null name.
    """
    return frequent_values(read_listings(spark, data_dir), "car_name", FREQUENT_SHARE)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between the training data and the requests.

    Returns each dataset's count and mean, plus the Kolmogorov-Smirnov statistic as ``max_gap``:
    0 for identical distributions, 1 if they do not overlap. Requests are deduplicated first.
    """
    columns = CAR_ROLES.numeric
    datasets = {
        "listing": read_cleaned_listings(spark, data_dir),
        "request": deduplicate_requests(
            parse_units(read_requests(spark, data_dir)), *columns
        ),
    }
    return numeric_drift(datasets, columns).withColumnRenamed("column_name", "feature")


def request_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's share of the requests with its share of the cleaned listings.

    Returns one row per column and category in either dataset, including null. A category that is
    common only in the requests is underrepresented in the training data.
    """
    columns = CAR_ROLES.categorical
    datasets = {
        "listing": read_cleaned_listings(spark, data_dir),
        "request": read_requests(spark, data_dir)
        .select("request_id", *columns)
        .distinct(),
    }
    return category_drift(datasets, columns)
