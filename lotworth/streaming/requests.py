"""Validate and score requests as they arrive, and monitor model error as deals close.

Rows may arrive arbitrarily late and must still be counted, so none of these jobs sets a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import aggregate_and_unpivot, null_count
from lotworth.functions.dates import utc_day
from lotworth.functions.numbers import unit_number
from lotworth.plans.market import load_latest_model, score_with_latest_model
from lotworth.plans.scoring import to_scoring_results
from lotworth.roles import CAR_ROLES
from lotworth.sources.storage import Output, new_shared_path
from lotworth.streaming.deliveries import deduplicate_stream
from lotworth.streaming.matching import track_daily_error
from lotworth.streaming.runner import (
    append_updates,
    for_each_batch,
    overwrite_table_each_batch,
    stream_table,
)

# A deal matches a quote if it closes within this many hours of the request.
MATCH_HOURS = 720


def stream_daily_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of request rows, nulls and unparseable values per day and column.

    Every delivery counts toward the UTC day of its request, however late it arrives.
    ``unreadable_count`` covers unit strings without a number and NaN asking prices.
    """
    columns = [name for name in CAR_ROLES.required if name != CAR_ROLES.label] + [
        "asking_price"
    ]
    is_unparseable = {
        name: F.isnotnull(name) & unit_number(F.col(name)).isNull()
        for name in CAR_ROLES.unit_text
    }
    is_unparseable["asking_price"] = F.isnan("asking_price")
    counts = (
        {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "null_count": null_count(name),
            "unreadable_count": F.count_if(is_unparseable.get(name, F.lit(False))),
        }
        for name in columns
    )
    requests = _stream_requests(spark, data_dir).withColumn(
        "request_day", utc_day("requested_at")
    )
    daily_counts = aggregate_and_unpivot(requests, counts, by=["request_day"])
    return overwrite_table_each_batch(
        daily_counts, output_dir or new_shared_path(spark, "daily-validation")
    )


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Monitor categories missing from the latest model's vocabulary, a signal to retrain.

    The stream counts all categories and known ones are filtered out after each batch, so the state
    stays valid when a different model is deployed. Returns the stored ``table``, with the delivery
    count and the first and last request time of each unseen category.
    """
    counts = (
        _stream_requests(spark, data_dir)
        .unpivot("requested_at", list(CAR_ROLES.categorical), "column_name", "category")
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("row_count"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )
    folder = output_dir or new_shared_path(spark, "categories")
    observed = Output(spark, f"{folder}/seen")
    unseen = Output(spark, f"{folder}/table")
    vocabulary = load_latest_model(spark, data_dir, models_dir)[1].vocabulary.to_table(
        spark
    )
    published = []

    def publish(category_counts: DataFrame) -> None:
        unseen_counts = category_counts.join(
            vocabulary, ["column_name", "category"], "left_anti"
        )
        published[:] = [unseen.replace(unseen_counts)]

    for_each_batch(
        counts, lambda batch: publish(observed.replace(batch)), folder, mode="complete"
    )
    if not published:
        # No new requests arrived, but the model may have changed.
        publish(observed.read(counts.schema))
    return unseen.read(counts.schema)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Score requests with the latest model, emitting each exactly once despite redeliveries.

    Returns all results so far. A request missing a numeric feature gets the ``status``
    ``incomplete`` and a null prediction.
    """
    scored = score_with_latest_model(
        _stream_requests(spark, data_dir), data_dir, models_dir
    )
    deduped = deduplicate_stream(
        scored.select("request_id", "model_id", "prediction"), "request_id"
    )
    return append_updates(
        to_scoring_results(deduped), output_dir or new_shared_path(spark, "answers")
    )


def stream_realized_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Track the daily error of the latest model's quotes against actual selling prices.

    Each deal that closes within 720 hours of its request counts once, regardless of arrival order.
    Returns ``deal_count``, ``mean_error`` and ``rmse`` per UTC closing day.
    """
    quotes = score_with_latest_model(
        _stream_requests(spark, data_dir), data_dir, models_dir
    )
    deals = stream_table(spark, data_dir, "closed_deals")
    folder = output_dir or new_shared_path(spark, "realized-error")
    return track_daily_error(quotes, deals, MATCH_HOURS, folder)


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "price_requests")
