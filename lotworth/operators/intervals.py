"""Price prediction intervals from held-out errors (split conformal prediction)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot
from lotworth.operators.ranking import running_totals
from lotworth.sources.storage import stored

_BINS_PER_DOUBLING = 64


def error_intervals(errors_df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Return the interval ``half_width`` and test ``coverage`` for each level, given in percent.

    ``errors_df`` holds the absolute ``error`` and ``calibrates``, which is false for test rows.
    Given n calibration errors, the half width is exactly the k-th smallest, where
    ``k = ceil((n + 1) * level / 100)``; it is null if k exceeds n.

    A histogram locates the bins that contain those ranks. Only the errors in those bins are
    sorted; every other bin is aggregated to a single count.
    """
    binned_df = stored(
        errors_df.select(
            "calibrates", "error", _log_scale_bin(F.col("error")).alias("bin")
        )
    )
    count_exprs = (
        F.count_if("calibrates").alias("calibration"),
        F.count_if(~F.col("calibrates")).alias("test"),
    )
    histogram = sorted(binned_df.groupBy("bin").agg(*count_exprs).collect())
    calibration_rows = sum(entry.calibration for entry in histogram)
    test_rows = sum(entry.test for entry in histogram)
    ranks = {level: -(-(calibration_rows + 1) * level // 100) for level in levels}

    target_bins, cumulative_count = [], 0
    for entry in histogram:
        if any(
            cumulative_count < rank <= cumulative_count + entry.calibration
            for rank in ranks.values()
        ):
            target_bins.append(entry.bin)
        cumulative_count += entry.calibration

    exact_error = F.when(F.col("bin").isin(target_bins), F.col("error")).alias("error")
    counts_df = binned_df.groupBy(F.lit("all").alias("group"), "bin", exact_error).agg(
        *count_exprs
    )
    cumulative_df = running_totals(
        counts_df, "group", ["bin", "error"], ["calibration", "test"]
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.min(F.when(F.col("running_calibration") >= rank, F.col(column)))

    intervals = (
        {
            "level": F.lit(level),
            "calibration_rows": F.lit(calibration_rows).cast("bigint"),
            "test_rows": F.lit(test_rows).cast("bigint"),
            "half_width": get_value_at_rank(rank, "error"),
            "coverage": F.try_divide(
                get_value_at_rank(rank, "running_test"), F.lit(test_rows)
            ),
        }
        for level, rank in ranks.items()
    )
    return aggregate_and_unpivot(cumulative_df, intervals)


def _log_scale_bin(error: Column) -> Column:
    """Map the error to a monotonic log-scale bin. Doubles stay below 2**1024, capping the bins."""
    return F.floor(F.log2(error + 1) * _BINS_PER_DOUBLING)
