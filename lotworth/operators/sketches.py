"""Approximate statistics computed in a single pass with fixed memory.

Each task builds a sketch of its own partition. A large table has too many tasks for a single
reducer to merge all their sketches, so they are merged in groups first (two-stage aggregation).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot, quoted

_MERGE_GROUPS = 512
# Rank error under 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# Standard error of about 0.6%.
_LOG_DISTINCT_REGISTERS = 15
# Count error of at most about 0.02% of the total row count.
_TRACKED_VALUES = 10_000


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def approx_quantiles(
    df: DataFrame, groups_df: DataFrame, value: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and a quantile ``estimate`` per group and ``percentile``.

    ``groups_df`` has one row per requested group, and its columns are the grouping keys. The
    estimate is one of the group's values, or null if it has none.
    """
    keys = groups_df.columns
    sketch_size = _QUANTILE_SKETCH_SIZE
    merged_df = (
        df.groupBy(*keys, _merge_group())
        .agg(F.kll_sketch_agg_double(value.cast("double"), sketch_size).alias("sketch"))
        .groupBy(*keys)
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    value_count = F.kll_sketch_get_n_double("sketch")
    quantiles_df = merged_df.filter(value_count > 0).select(
        *keys,
        value_count.alias("value_count"),
        F.kll_sketch_get_quantile_double("sketch", probabilities).alias("estimates"),
    )
    return (
        groups_df.join(quantiles_df, keys, "left")
        .fillna(0, ["value_count"])
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            *keys,
            "percentile",
            "value_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` per column, excluding nulls."""
    columns = [F.col(quoted(name)) for name in df.columns]
    # Hash first to support all data types and to count empty strings, which the sketch ignores.
    hashes = [F.when(column.isNotNull(), F.xxhash64(column)) for column in columns]
    partial_df = df.groupBy(_merge_group()).agg(
        F.array(*map(F.count, columns)).alias("counts"),
        F.array(*[F.hll_sketch_agg(h, _LOG_DISTINCT_REGISTERS) for h in hashes]).alias(
            "sketches"
        ),
    )
    records = (
        {
            "column_name": F.lit(name),
            "value_count": F.coalesce(F.sum(F.get("counts", i)), F.lit(0)),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union_agg(F.get("sketches", i))
            ),
        }
        for i, name in enumerate(df.columns)
    )
    return aggregate_and_unpivot(partial_df, records)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values whose ``count_estimate`` is at least ``min_support`` times ``total_rows``.

    Nulls are excluded from both counts. The long tail of rare values is never shuffled.
    """
    max_items_tracked = F.lit(_TRACKED_VALUES)
    non_null_df = df.filter(F.isnotnull(column))
    partial_df = non_null_df.groupBy(_merge_group()).agg(
        F.count("*").alias("count"),
        F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        ).alias("sketch"),
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no rows.
    merged_df = partial_df.groupBy(F.lit(column).alias("key")).agg(
        F.sum("count").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    k = F.lit(min(math.ceil(2 / min_support), _TRACKED_VALUES))
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return merged_df.select(
        F.inline(top_k).alias(column, "count_estimate"), "total_rows"
    ).filter(F.col("count_estimate") >= F.col("total_rows") * min_support)
