"""Read the market tables as streams, and run streaming queries over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from lotworth.session import configured, get_parallelism
from lotworth.sources.storage import BatchStore, Output
from lotworth.sources.tables import SCHEMAS

# Input bytes per core in each micro-batch. Limits the work lost if a query is interrupted.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
# By default the file source skips files over a week older than the newest, e.g. ones moved in late.
_MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches of bounded size."""
    batch_bytes = BATCH_BYTES_PER_CORE * get_parallelism(spark)
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream with its declared schema."""
    # The braces turn the path into a glob, which unlike a plain path may point to a single file.
    return file_stream(spark, SCHEMAS[name]).parquet(f"{data_dir}/{{{name}}}.parquet")


def append_to_table(stream: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Append each row to ``<folder>/table`` exactly once, and return the table."""
    spark = stream.sparkSession
    path = f"{folder}/table"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    _run_available_now(spark, writer, folder)
    return spark.read.schema(stream.schema).parquet(path)


def overwrite_table_each_batch(aggregated: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``<folder>/table`` with the complete aggregate after each batch, and return it."""
    table = Output(aggregated.sparkSession, f"{folder}/table")
    for_each_batch(aggregated, table.replace, folder, mode="complete")
    return table.read(aggregated.schema)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    folder: str,
    mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch. The last batch may be replayed after a restart."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, _: handler(batch)
    )
    _run_available_now(stream.sparkSession, writer, folder)


def append_updates(updates: DataFrame, folder: str) -> DataFrame:
    """Append each batch of updates to ``<folder>/table`` exactly once, and return the table."""
    table = BatchStore(updates.sparkSession, f"{folder}/table")
    publish_each_batch(
        updates, table, lambda batch, path: batch.write.parquet(path), folder
    )
    return table.read(updates.schema)


def publish_each_batch(
    updates: DataFrame,
    output: BatchStore,
    write_fn: Callable[[DataFrame, str], None],
    folder: str,
) -> None:
    """Write each batch of new or updated rows to its own subfolder exactly once via ``write_fn``.

    If an already published batch is replayed after a restart, it goes to the ``noop`` sink so that
    the streaming state is still updated.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id in output:
            batch.write.format("noop").mode("append").save()
            return
        with output.publishing(batch_id) as path:
            write_fn(batch, path)

    _run_available_now(
        output.spark,
        updates.writeStream.outputMode("update").foreachBatch(publish),
        folder,
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    with configured(spark, _state_defaults(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state store configs not set on the session. Queries copy them at start.

    Rows may arrive arbitrarily late, so state is never evicted and must be stored on disk.
    """
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
