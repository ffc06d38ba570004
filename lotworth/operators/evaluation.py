"""Compute evaluation metrics from row-level predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotworth.functions.columns import all_present, alias_columns
from lotworth.functions.numbers import round_to_integer
from lotworth.functions.predictions import error_aggregates
from lotworth.operators.splits import SEED

_BOOTSTRAP_BLOCKS = 4096


def evaluate(
    scored_df: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute ``row_count``, ``mean_error``, ``rmse`` and ``r2`` over labelled, predicted rows."""
    # A filter would be pushed below the prediction and recompute it, so mask the label instead.
    masked_label = F.when(all_present(scored_df, [label, prediction]), F.col(label))
    metrics = error_aggregates(F.col("_label"), F.col(prediction))
    return (
        scored_df.withColumn("_label", masked_label)
        .groupBy(*by)
        .agg(*alias_columns(metrics))
    )


def evaluate_segments(
    scored_df: DataFrame, label: str, columns: Sequence[str]
) -> DataFrame:
    """Run ``evaluate`` per ``column_name`` and ``category``, including null, in a single pass."""
    segments_df = scored_df.unpivot(
        [label, "prediction"], list(columns), "column_name", "category"
    )
    return evaluate(segments_df, label, by=["column_name", "category"])


def residuals(scored_df: DataFrame, label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Return the label, the prediction rounded to an integer, and their absolute ``error``."""
    rounded_df = scored_df.select(
        *keep, label, round_to_integer(F.col("prediction")).alias("prediction")
    )
    return rounded_df.select(
        "*", F.abs(rounded_df[label] - rounded_df.prediction).alias("error")
    )


def top_errors_per_group(
    errors_df: DataFrame, group_column: str, key: str, limit: int
) -> DataFrame:
    """Return the rows with the largest ``error`` per non-null group, with their ``error_rank``.

    Ties are broken by ascending key. Spark applies the rank limit in every task before the shuffle,
    so a group's task receives at most ``limit`` rows per input task, regardless of group size.
    """
    window = Window.partitionBy(group_column).orderBy(F.desc("error"), key)
    return (
        errors_df.filter(F.isnotnull(group_column))
        .withColumn("error_rank", F.row_number().over(window))
        .filter(F.col("error_rank") <= limit)
    )


def calibration(errors_df: DataFrame, label: str, band_width: int) -> DataFrame:
    """Bin ``residuals`` by prediction and return each bin's mean prediction, mean label and RMSE."""
    band_from = (F.floor(F.col("prediction") / band_width) * band_width).alias(
        "band_from"
    )
    return errors_df.groupBy(band_from).agg(
        F.count("*").alias("row_count"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(label).alias("mean_label"),
        F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"),
    )


def resampled_rmse(
    errors_df: DataFrame, key: str, num_resamples: int, seed: int = SEED
) -> DataFrame:
    """Bootstrap the RMSE of ``error``, returning ``row_count`` and ``rmse`` per ``resample_no``.

    Rows are hashed into blocks by their unique key, and each resample draws as many blocks as
    there are, with replacement. Every row is sampled once on average, and because the blocks are
    random, the variance matches that of a row-level bootstrap. The table is scanned only once
    instead of once per resample (Chamandy et al., "Estimating Uncertainty for Massive Data
    Streams", 2012).
    """

    def hash_to_block(*columns: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), *columns), F.lit(_BOOTSTRAP_BLOCKS)
        ).alias("block")

    blocks_df = errors_df.groupBy(hash_to_block(key)).agg(
        F.count("error").alias("size"), F.sum(F.col("error") ** 2).alias("squares")
    )
    draws_df = errors_df.sparkSession.range(1, num_resamples + 1).select(
        F.col("id").cast("int").alias("resample_no"),
        F.explode(F.sequence(F.lit(1), F.lit(_BOOTSTRAP_BLOCKS))).alias("draw"),
    )
    return (
        draws_df.select("resample_no", hash_to_block("resample_no", "draw"))
        .join(F.broadcast(blocks_df), "block", "left")
        .groupBy("resample_no")
        .agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("row_count"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum("size"))).alias("rmse"),
        )
    )
