"""Count rows lost in cleaning and feature assembly. Before and after counts share one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot, all_present, null_count
from lotworth.operators.cleaning import (
    DROPPED,
    FEATURED,
    SKIPPED,
    STAGE_COLUMN,
    with_stage,
)
from lotworth.operators.splits import TRAIN
from lotworth.roles import CAR_ROLES, ColumnRoles


def compare_null_counts(raw_df: DataFrame, roles: ColumnRoles = CAR_ROLES) -> DataFrame:
    """Count raw and cleaned rows and nulls per required column; ``passed`` means no nulls remain."""
    staged_df = with_stage(raw_df.withColumn("_raw", F.struct(*roles.required)), roles)
    is_retained = F.col(STAGE_COLUMN) != DROPPED
    aggregates = (
        {
            "column_name": F.lit(name),
            "raw_rows": F.count("*"),
            "raw_nulls": null_count(f"_raw.{name}"),
            "cleaned_rows": F.count_if(is_retained),
            "cleaned_nulls": F.count_if(F.isnull(name) & is_retained),
        }
        for name in roles.required
    )
    return aggregate_and_unpivot(staged_df, aggregates).withColumn(
        "passed", F.col("cleaned_nulls") == 0
    )


def count_rows_by_stage(
    raw_df: DataFrame, split: Column, roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Return one row of counts. Dropped, skipped, training and test rows sum to the raw count."""
    stage = F.col(STAGE_COLUMN)
    featured_rows = F.count_if(stage == FEATURED)
    train_rows = F.count_if((stage == FEATURED) & (split == TRAIN))
    return with_stage(raw_df, roles).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(stage == DROPPED).alias("dropped_rows"),
        F.count_if(stage != DROPPED).alias("cleaned_rows"),
        F.count_if(stage == SKIPPED).alias("skipped_rows"),
        featured_rows.alias("featured_rows"),
        train_rows.alias("train_rows"),
        (featured_rows - train_rows).alias("test_rows"),
        F.lit(len(roles.features)).alias("feature_count"),
    )


def count_dropped_rows_by_group(
    raw_df: DataFrame, by: Sequence[Column | str], roles: ColumnRoles = CAR_ROLES
) -> DataFrame:
    """Report excluded rows, cleaned rows with a null category, and the usable share per group."""
    staged_df = with_stage(raw_df, roles)
    stage = F.col(STAGE_COLUMN)
    has_null_category = (stage != DROPPED) & ~all_present(staged_df, roles.categorical)
    return staged_df.groupBy(*by).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(stage == DROPPED).alias("dropped_rows"),
        F.count_if(stage == SKIPPED).alias("skipped_rows"),
        F.count_if(has_null_category).alias("null_category_rows"),
        (F.count_if(stage == FEATURED) / F.count("*")).alias("usable_share"),
    )
