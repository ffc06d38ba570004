"""Deduplicate streams, regardless of how late or how often a row is redelivered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_NEW = "_is_new"


def track_first_values(
    stream: DataFrame, keys: Sequence[str], is_delivery: Column | None = None
) -> DataFrame:
    """Emit one row per key in each micro-batch. Requires the ``update`` output mode.

    Non-key columns hold the first non-null value seen for the key, and ``IS_NEW`` is true in the
    batch that first delivers the key. If ``is_delivery`` is given, rows for which it is not true
    do not count as deliveries; they only look up existing state.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. An aggregation
    combines duplicates map-side, so a heavily duplicated row causes no skew.
    """
    # In a stream this is the batch timestamp, which is checkpointed and reused on replay.
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    values = [
        F.first(c, ignorenulls=True).alias(c) for c in stream.columns if c not in keys
    ]
    first_seen = F.min(
        "_batch" if is_delivery is None else F.when(is_delivery, F.col("_batch"))
    )
    return timestamped.groupBy(*keys).agg(
        *values, (first_seen == F.max("_batch")).alias(IS_NEW)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit each key's row once, in its first batch. Requires the ``update`` output mode."""
    return track_first_values(stream, [key]).filter(IS_NEW).select(*stream.columns)
