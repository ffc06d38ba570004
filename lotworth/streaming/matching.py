"""Match a stream of quotes with the stream of subsequent deals.

A stream-stream join would shuffle all deals for a request to one task, and a single request may
account for a large share of all deals. Instead, the streaming state has one entry per quote and
one per deal, and each micro-batch looks up the quote once per request. The join then runs as a
batch join, where adaptive query execution (AQE) splits skewed keys.

Each micro-batch writes the following match state tables to the ``ledger`` folder:

``waiting``
    The batch's new deals that have no quote yet. A quote is new in only one batch, so each deal is
    matched once and need not be deleted. Every ``PAGES_PER_COMPACTION`` batches, all pending deals
    are compacted into the current batch, and earlier batches are no longer read.
``released``
    The requests whose pending deals were matched in this batch.
``days``
    Running totals over all matches, by closing day.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotworth.functions.dates import utc_day
from lotworth.sources.storage import BatchStore, ScratchFolder, write_tables
from lotworth.streaming.deliveries import IS_NEW, track_first_values
from lotworth.streaming.runner import publish_each_batch

PAGES_PER_COMPACTION = 100

_DEAL_COLUMNS = ("deal_id", "request_id", "closed_at", "selling_price")
_QUOTE_COLUMNS = ("request_id", "requested_at", "prediction", "quoted")
_DAILY_ERRORS_SCHEMA = (
    "closed_day date, deal_count bigint, errors double, squared_errors double"
)


def track_daily_error(
    quotes: DataFrame, deals: DataFrame, match_hours: int, folder: str
) -> DataFrame:
    """Process available quotes and deals; return daily ``deal_count``, ``mean_error`` and ``rmse``.

    A deal matches its request's quote if it closes between 0 and ``match_hours`` hours after it.
    Either may arrive first, and both may be duplicated. A quote's prediction may be null.
    """
    deals = deals.select(*_DEAL_COLUMNS).dropna()
    # Each deal also emits a lookup row for its request, which pulls the quote into the batch.
    events = (
        quotes.withColumn("quoted", F.lit(True))
        .select(*_QUOTE_COLUMNS)
        .unionByName(deals, allowMissingColumns=True)
        .unionByName(deals.select("request_id"), allowMissingColumns=True)
    )
    ledger = BatchStore(quotes.sparkSession, f"{folder}/ledger")
    is_delivery = F.col("quoted") | F.isnotnull("deal_id")
    updates = track_first_values(events, ["request_id", "deal_id"], is_delivery)
    publish_each_batch(
        updates, ledger, partial(_write_match_state, ledger, match_hours), folder
    )
    return _read_state_table(
        ledger, range(ledger.count())[-1:], "days", _DAILY_ERRORS_SCHEMA
    ).select(
        "closed_day",
        "deal_count",
        (F.col("errors") / F.col("deal_count")).alias("mean_error"),
        F.sqrt(F.col("squared_errors") / F.col("deal_count")).alias("rmse"),
    )


def _write_match_state(
    ledger: BatchStore, match_hours: int, batch: DataFrame, path: str
) -> None:
    """Write the match state tables for a micro-batch of quote and deal updates."""
    batch_id = ledger.count()
    active_batch_ids = range(
        max(batch_id - 1, 0) // PAGES_PER_COMPACTION * PAGES_PER_COMPACTION, batch_id
    )
    with ScratchFolder(ledger.spark) as scratch:
        batch.write.parquet(staging_path := scratch.new_path())
        # Read back through the ledger's session, because AQE is disabled in the batch's session.
        updates = ledger.spark.read.schema(batch.schema).parquet(staging_path)
        quotes = updates.filter("quoted").select(*_QUOTE_COLUMNS, IS_NEW)
        deals = updates.filter(F.isnotnull("deal_id") & F.col(IS_NEW)).select(
            *_DEAL_COLUMNS
        )

        prior_pending = _read_state_table(
            ledger, active_batch_ids, "waiting", deals.schema
        )
        released = prior_pending.join(quotes.filter(IS_NEW), "request_id")
        request_ids = released.select("request_id").distinct()
        pending = deals.join(quotes, "request_id", "left_anti")
        if batch_id % PAGES_PER_COMPACTION == 0:
            matched = _read_state_table(
                ledger, active_batch_ids, "released", request_ids.schema
            ).union(request_ids)
            pending = pending.unionByName(
                prior_pending.join(matched, "request_id", "left_anti")
            )

        days = _read_state_table(
            ledger, active_batch_ids[-1:], "days", _DAILY_ERRORS_SCHEMA
        )
        days = _accumulate_daily_errors(
            days, deals.join(quotes, "request_id").union(released), match_hours
        )
        write_tables({"waiting": pending, "released": request_ids, "days": days}, path)


def _read_state_table(
    ledger: BatchStore, batch_ids: range, table: str, schema: StructType | str
) -> DataFrame:
    return ledger.spark.read.schema(schema).parquet(
        *[f"{ledger.path(n)}/{table}" for n in batch_ids]
    )


def _accumulate_daily_errors(
    days: DataFrame, joined_deals: DataFrame, match_hours: int
) -> DataFrame:
    """Add the prediction errors of deals already joined to their quotes to the daily totals."""
    error = F.col("selling_price") - F.col("prediction")
    deadline = F.timestamp_add("HOUR", F.lit(match_hours), "requested_at")
    in_match_window = F.col("closed_at").between(F.col("requested_at"), deadline)
    matches = joined_deals.filter(in_match_window & error.isNotNull()).select(
        utc_day("closed_at").alias("closed_day"),
        F.lit(1).alias("deal_count"),
        error.alias("errors"),
        (error * error).alias("squared_errors"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("deal_count", "errors", "squared_errors")
    ]
    return days.unionByName(matches).groupBy("closed_day").agg(*sums)
