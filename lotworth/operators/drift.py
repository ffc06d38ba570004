"""Measure column drift between two datasets, such as training listings and the cars being priced.

``datasets`` maps the two dataset names to their DataFrames; the names prefix the output columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.operators.ranking import running_totals
from lotworth.sources.storage import checkpoint_rows
from lotworth.sources.tables import create_small_df


def numeric_drift(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each dataset's count and mean and the exact Kolmogorov-Smirnov ``max_gap`` by column."""
    counts_df = _value_counts(datasets, columns, "double").filter(F.isnotnull("value"))
    cumulative_df = running_totals(counts_df, "column_name", ["value"], list(datasets))
    first_cdf, second_cdf = (
        F.try_divide(f"running_{name}", f"total_{name}") for name in datasets
    )
    aggregates = []
    for name in datasets:
        weighted_sum = F.sum(F.when(F.col(name) > 0, F.col("value") * F.col(name)))
        aggregates += [
            F.sum(name).alias(f"{name}_count"),
            F.try_divide(weighted_sum, F.sum(name)).alias(f"{name}_mean"),
        ]
    stats_df = cumulative_df.groupBy("column_name").agg(
        *aggregates, F.max(F.abs(first_cdf - second_cdf)).alias("max_gap")
    )
    columns_df = create_small_df(
        counts_df.sparkSession, [[c] for c in columns], "column_name string"
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(
        0, [f"{name}_count" for name in datasets]
    )


def category_drift(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return each dataset's row count and share by column and category, including null."""
    counts_df = checkpoint_rows(_value_counts(datasets, columns, "string"))
    totals = (
        counts_df.filter(F.col("column_name") == columns[0])
        .agg(*map(F.sum, datasets))
        .first()
    )
    return counts_df.select(
        "column_name",
        F.col("value").alias("category"),
        *[F.col(name).alias(f"{name}_count") for name in datasets],
        *[
            F.try_divide(name, F.lit(total or 0)).alias(f"{name}_share")
            for name, total in zip(datasets, totals)
        ],
    )


def _value_counts(
    datasets: Mapping[str, DataFrame], columns: Sequence[str], dtype: str
) -> DataFrame:
    """Count rows by ``column_name`` and ``value``, with a count column named after each dataset."""
    values = [F.col(c).cast(dtype) for c in columns]
    first_df, second_df = (
        df.select(F.lit(name).alias("_side"), *values) for name, df in datasets.items()
    )
    return (
        first_df.unionByName(second_df)
        .unpivot("_side", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(F.col("_side") == dataset).alias(dataset)
                for dataset in datasets
            ]
        )
    )
