"""Compare the prices quoted for requests with the prices paid in the resulting deals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.sources.tables import CAR_COLUMNS


def labelled_requests(deals_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Join distinct deals to their requests, returning raw listings labelled with the price paid.

    Redelivered requests are deduplicated before the join. Adaptive query execution handles skew
    from hot request ids.
    """
    car_cols = [name for name in CAR_COLUMNS if name in requests_df.columns]
    cars_df = requests_df.select("request_id", *car_cols).distinct()
    return deals_df.join(cars_df, "request_id").select(
        "deal_id", "request_id", *CAR_COLUMNS
    )


def realized_error(
    deals_df: DataFrame, quotes_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics of ``prediction`` against ``selling_price`` for each ``by`` group.

    Grouping columns may come from either input. ``quotes_df`` must have one row per
    ``request_id``. Each deal for a quoted request is counted once: in ``row_count`` if it has
    both a price and a prediction, otherwise in ``skipped_rows``.

    Deals are pre-aggregated before the join to avoid skew, so a request with many deals
    contributes only one row per group.
    """
    keys = ["request_id", *[name for name in by if name in deals_df.columns]]
    price = F.col("selling_price").cast("decimal(14, 0)")
    deal_stats_df = (
        deals_df.filter(F.isnotnull("request_id"))
        .select("deal_id", *keys, "selling_price")
        .dropDuplicates(["deal_id"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("deals"),
            F.count(price).alias("size"),
            F.sum(price).alias("total"),
            F.sum(price * price).alias("squares"),
            F.var_pop("selling_price").alias("variance"),
        )
    )
    count = F.col("size")
    mean_error = F.try_divide(F.col("total").cast("double"), count) - F.col(
        "prediction"
    )
    totals_df = (
        deal_stats_df.join(quotes_df, "request_id")
        .groupBy(*by)
        .agg(
            F.sum("deals").alias("deals"),
            F.sum(count * mean_error).alias("errors"),
            F.sum(count * (F.col("variance") + mean_error * mean_error)).alias(
                "squared_errors"
            ),
            *[
                F.sum(F.when(F.isnotnull("prediction"), F.col(name))).alias(name)
                for name in ("size", "total", "squares")
            ],
        )
        .fillna(0, ["deals", "size"])
    )
    total_sum_of_squares = _sum_squared_deviations(
        count, F.col("total"), F.col("squares")
    )
    return totals_df.select(
        *by,
        count.alias("row_count"),
        (F.col("deals") - count).alias("skipped_rows"),
        F.try_divide("errors", count).alias("mean_error"),
        F.sqrt(F.try_divide("squared_errors", count)).alias("rmse"),
        (1 - F.try_divide("squared_errors", total_sum_of_squares)).alias("r2"),
    )


def _sum_squared_deviations(
    count: Column, total: Column, sum_of_squares: Column
) -> Column:
    """Compute the sum of squared deviations from the mean, given exact sums of integer values.

    Values are centered on the integer part of the mean using decimal arithmetic, which avoids
    catastrophic cancellation between the large terms.
    """
    integer_mean = F.call_function("div", total, count)
    remainder = total - integer_mean.cast("decimal(14, 0)") * count
    shifted_sum_of_squares = (sum_of_squares - integer_mean * (total + remainder)).cast(
        "double"
    )
    return F.when(
        count > 0, shifted_sum_of_squares - remainder.cast("double") ** 2 / count
    )
