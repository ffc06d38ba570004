"""Readers and transformations of the market tables, shared by several jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.operators.changes import (
    apply_changes,
    with_default_change_columns,
    get_latest_changes,
    filter_active_rows,
)
from lotworth.operators.cleaning import clean
from lotworth.operators.model import PriceModel
from lotworth.operators.registry import get_latest_model, read_registry
from lotworth.operators.splits import key_bucket, assign_train_test
from lotworth.operators.summary import Summary, summarize
from lotworth.sources.tables import CAR_COLUMNS, read_stored_columns, read_table


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def read_listings_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the listing columns present in the files, so validation can detect missing ones."""
    return read_stored_columns(spark, data_dir, "car_listings")


def read_updated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored listings and apply the CDC feed."""
    snapshot = with_default_change_columns(
        read_listings_as_stored(spark, data_dir).drop("listed_at")
    )
    changes = to_change_records(read_table(spark, data_dir, "listing_changes")).select(
        snapshot.columns
    )
    return filter_active_rows(
        apply_changes(snapshot, get_latest_changes(changes, "listing_id"), "listing_id")
    )


def read_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_listings(spark, data_dir))


def listing_bucket() -> Column:
    """Return a listing's hash bucket (0 to 99), from which all listing splits are derived."""
    return key_bucket("listing_id")


def listing_split_label() -> Column:
    return assign_train_test(listing_bucket())


def summarize_listings(
    spark: SparkSession, data_dir: str, split_label: Column | None = None
) -> Summary:
    return summarize(read_listings_as_stored(spark, data_dir), part=split_label)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price requests, including duplicate deliveries."""
    return read_table(spark, data_dir, "price_requests")


def deduplicate_requests(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and the given columns, then deduplicate on ``request_id``.

    Redelivered requests are exact duplicates, so it is safe to deduplicate after the projection,
    when the rows are narrower.
    """
    return df.select("request_id", *columns).dropDuplicates(["request_id"])


def read_model_registry(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Read the model registry from ``models_dir`` if given, or from the ``price_models`` table."""
    if models_dir:
        return read_registry(spark, models_dir)
    return read_table(spark, data_dir, "price_models")


def load_latest_model(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> tuple[int, PriceModel]:
    """Return ``(model_id, model)`` for the latest model in the registry."""
    return get_latest_model(read_model_registry(spark, data_dir, models_dir))


def score_with_latest_model(
    cars: DataFrame, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Add the latest model's ``model_id`` and ``prediction`` (null for incomplete rows)."""
    model_id, model = load_latest_model(cars.sparkSession, data_dir, models_dir)
    scored_df = model.transform(cars, keep_incomplete=True)
    return scored_df.withColumn("model_id", F.lit(model_id).cast("bigint"))


def to_change_records(
    feed: DataFrame, also_deleted: Column | bool = False
) -> DataFrame:
    """Convert the listing change feed to the record format that ``CdcTable.merge`` expects."""
    is_deleted = ((F.col("change_type") == "delete") | also_deleted).alias("deleted")
    return feed.select(
        "listing_id", *CAR_COLUMNS, "changed_at", "change_id", is_deleted
    )
