"""Maintain dealer stock: the cleaned rows from each dealer's latest usable upload."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.operators.cleaning import clean
from lotworth.operators.ranking import get_latest_per_key
from lotworth.roles import CAR_ROLES
from lotworth.sources.storage import Output, exists, write_and_read
from lotworth.sources.tables import CAR_COLUMNS, create_small_df
from lotworth.sources.uploads import (
    missing_header_columns,
    split_uploads,
    parse_upload_rows,
    with_header,
)

# Number of partitions in a new stock table, which is hash-partitioned by dealer.
STOCK_PARTITIONS = 32

_UPLOAD_COLUMNS = ("dealer_id", "upload_id", "uploaded_at")
_PARTITIONS_SCHEMA = "part int, folder string"
# Maximum size of the Bloom filter on upload ids, in 64-bit words.
_FILTER_WORDS = 1 << 20


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """List the critical columns missing from each upload's header; mark it ``usable`` if none."""
    missing_columns = missing_header_columns(CAR_ROLES.critical).alias(
        "missing_columns"
    )
    header_checks_df = with_header(uploads_df).select(*_UPLOAD_COLUMNS, missing_columns)
    return header_checks_df.withColumn("usable", F.array_size("missing_columns") == 0)


def current_stock(uploads_df: DataFrame) -> DataFrame:
    """Compute the current stock from the uploads without writing it to a table."""
    return _get_cleaned_rows(
        uploads_df,
        _get_latest_uploads(
            check_headers(uploads_df).filter("usable").select(*_UPLOAD_COLUMNS)
        ),
    )


def update_stock(
    folder: str,
    uploads_df: DataFrame,
    header_checks_df: DataFrame,
    num_partitions: int = STOCK_PARTITIONS,
) -> DataFrame:
    """Replace the rows of each dealer with a newer usable upload and return the full stock table.

    ``header_checks_df`` is the output of ``check_headers``. Each version writes ``rows`` only for
    partitions with a changed dealer. Its ``parts`` manifest maps every partition to a directory,
    which may belong to an earlier version. ``sources`` tracks each dealer's latest upload, even one
    with no clean rows, so updates are idempotent and uploads can be processed out of order.
    """
    spark = uploads_df.sparkSession
    candidates_df = header_checks_df.filter("usable").select(*_UPLOAD_COLUMNS)
    stock = Output(spark, folder)
    previous_sources_df = stock.read(candidates_df.schema, "sources")
    partition_paths = dict(
        stock.read(_PARTITIONS_SCHEMA, "parts").collect()
    ) or dict.fromkeys(range(num_partitions))
    partition_col = F.pmod(F.xxhash64("dealer_id"), F.lit(len(partition_paths))).alias(
        "part"
    )

    with stock.publishing() as version_path:
        latest_df = write_and_read(
            _get_latest_uploads(candidates_df.unionByName(previous_sources_df)),
            f"{version_path}/sources",
        )
        changed_df = latest_df.join(previous_sources_df, "upload_id", "left_anti")
        changed_partitions = [
            row.part for row in changed_df.select(partition_col).distinct().collect()
        ]
        updates_df = _get_cleaned_rows(uploads_df, changed_df)

        def read_partitions(partition_ids: list[int]) -> DataFrame:
            paths = [
                f"{stock.folder}/{partition_paths[partition_id]}"
                for partition_id in partition_ids
                if partition_paths[partition_id]
            ]
            return spark.read.schema(updates_df.schema).parquet(*paths)

        merged_df = updates_df.unionByName(
            read_partitions(changed_partitions).join(
                changed_df, "dealer_id", "left_anti"
            )
        )
        merged_df.select("*", partition_col).hint("rebalance", "part").write.parquet(
            f"{version_path}/rows", None, "part"
        )
        for partition_id in changed_partitions:
            relative_path = f"{version_path.rsplit('/', 1)[1]}/rows/part={partition_id}"
            partition_paths[partition_id] = (
                relative_path
                if exists(spark, f"{stock.folder}/{relative_path}")
                else None
            )
        manifest_df = create_small_df(
            spark, partition_paths.items(), _PARTITIONS_SCHEMA
        )
        manifest_df.coalesce(1).write.parquet(f"{version_path}/parts")
    return read_partitions(list(partition_paths))


def _get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    return get_latest_per_key(uploads_df, "dealer_id", ["uploaded_at", "upload_id"])


def _get_cleaned_rows(uploads_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Parse and clean the uploads listed in ``selected_df``.

    A bounded, single-hash Bloom filter drops nearly all other uploads map-side, so their text
    is not shuffled even when ``selected_df`` is too large to broadcast.
    """
    word_index = F.pmod(F.xxhash64("upload_id"), F.lit(_FILTER_WORDS)).alias("_word")
    bloom_filter_df = selected_df.groupBy(word_index).agg(
        F.bit_or(_upload_bit_mask()).alias("_bits")
    )
    candidates_df = uploads_df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word"
    )
    candidates_df = candidates_df.filter(
        F.col("_bits").bitwiseAND(_upload_bit_mask()) != 0
    ).select(uploads_df.columns)
    files_df = split_uploads(candidates_df.join(selected_df, "upload_id", "left_semi"))
    cleaned_df = clean(parse_upload_rows(files_df, CAR_COLUMNS))
    return cleaned_df.select("dealer_id", "upload_id", "row_no", *CAR_COLUMNS)


def _upload_bit_mask() -> Column:
    return F.expr("shiftleft(1L, pmod(hash(upload_id), 64))")
