"""Running totals and latest-row deduplication without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotworth.sources.storage import checkpoint_rows


def running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>``, inclusive of the current row, and ``total_<column>`` per group.

    Intended for a few groups of any size; ``order_by`` must be unique within a group. Rows are
    range-partitioned, and each partition's cumulative sum is computed in parallel and then
    offset by the subtotals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    ranges_df = checkpoint_rows(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        ranges_df.groupBy(group_col, "_range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            group_col,
            "_range",
            F.array(*[F.sum(name).over(preceding_window) for name in value_cols]).alias(
                "_before"
            ),
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy(group_col, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_exprs = {
        f"running_{name}": F.coalesce(F.get("_before", i), F.lit(0))
        + F.sum(name).over(running_window)
        for i, name in enumerate(value_cols)
    }
    # Hash partitioning would put several ranges in one partition and leave others empty.
    repartitioned_df = ranges_df.repartitionById(
        max(ranges_df.rdd.getNumPartitions(), 1), "_range"
    )
    # Safe to broadcast: the offsets have at most one row per shuffle partition, plus one per group.
    joined_df = repartitioned_df.join(F.broadcast(offsets_df), [group_col, "_range"])
    return joined_df.withColumns(running_exprs).drop("_range", "_before")


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. Map-side aggregation avoids skew from hot keys."""
    payload = F.struct(*[name for name in df.columns if name != key])
    latest_df = df.groupBy(key).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_winner")
    )
    return latest_df.select(key, "_winner.*").select(*df.columns)
