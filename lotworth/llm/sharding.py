"""Split a corpus into equal-sized, stratified shards that preserve each source's proportion.

Rows within a source are shuffled by a seeded hash and ranked. Dividing the rank by the source's
row count spreads each source evenly between 0 and 1, so sorting all rows by this fractional rank
interleaves the sources, and every contiguous range has the corpus's source mix. Each shard is one
such range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotworth.llm.frames import integer_divide, make_struct, uniform
from lotworth.llm.groups import with_group_position
from lotworth.session import get_parallelism
from lotworth.sources.storage import ScratchFolder, stored, write_and_read

# Both sorts are range-partitioned. Using several ranges per task balances the load.
_RANGES_PER_TASK = 16


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the document's position within its shard), both zero-based.

    Every row gets its own slot, and shard sizes differ by at most one row. The result depends on
    ids, strata and seed, never on partitioning. Only ids are sorted; the other columns are
    shuffled once, in a join.

    Null strata and ids are treated as ordinary values. Ties on both are broken by the other
    columns, and each copy of a duplicate row is assigned separately. Texts may be null, empty or
    of any length. With fewer rows than shards, some shards stay empty, and empty input gives an
    empty result. Other columns pass through, but existing ``shard`` and ``slot`` are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position = F.col("position")
    total_rows = F.col("group_size")
    shard = integer_divide(position * num_shards, total_rows)
    slot = position - integer_divide(shard * total_rows + num_shards - 1, num_shards)
    keyed_docs = _with_unique_key(docs, stratum_col)
    with ScratchFolder(docs.sparkSession) as scratch:
        ranked_keys = _interleave_keys(keyed_docs.select("key"), seed, scratch)
        assignments = stored(
            ranked_keys.select(
                "key", shard.cast("int").alias("shard"), slot.alias("slot")
            )
        )
    sharded_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return (
        keyed_docs.join(assignments, "key")
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_docs: DataFrame, folder: str, rows_per_file: int = 100_000
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet and read it back.

    Each ``shard=<s>/shard_part=<p>`` partition holds one file of consecutive, sorted slots, so a
    shard of any size can be written in parallel and read in slot order, one part at a time.
    """
    shard_part = integer_divide(F.col("slot"), rows_per_file)
    partition_cols = ["shard", "shard_part"]
    partitioned_docs = sharded_docs.withColumn("shard_part", shard_part).repartition(
        *partition_cols
    )
    return write_and_read(
        partitioned_docs.sortWithinPartitions(*partition_cols, "slot"),
        folder,
        *partition_cols,
    )


def _with_unique_key(docs: DataFrame, stratum_col: str) -> DataFrame:
    """Return each input row as a ``row`` struct with a unique ``key``.

    The key is the id and stratum, plus a content hash and copy number when that pair is not
    unique. Copies are counted per input partition, so they are never shuffled to a single task.
    Since they are identical, the order in which they are numbered does not matter.
    """
    natural_key = make_struct(id=docs["doc_id"], stratum=docs[stratum_col])
    rows = docs.select(natural_key.alias("name"), F.struct("*").alias("row"))
    duplicate_keys = stored(
        rows.groupBy("name").count().filter(F.col("count") > 1).select("name")
    )
    content_hash = F.xxhash64(F.col("row").cast("string"))
    duplicates = rows.join(duplicate_keys, "name", "left_semi")
    duplicates = stored(
        duplicates.withColumns(
            {"content": content_hash, "task": F.spark_partition_id()}
        )
    )
    numbered_duplicates = with_group_position(
        duplicates, F.struct("name", "content"), F.col("task"), ["task"]
    )
    all_rows = rows.join(duplicate_keys, "name", "left_anti").unionByName(
        numbered_duplicates, allowMissingColumns=True
    )
    return all_rows.select(
        F.struct("name.*", "content", "position").alias("key"), "row"
    )


def _interleave_keys(keys: DataFrame, seed: int, scratch: ScratchFolder) -> DataFrame:
    """Assign each key a global position, ordered by its fractional rank within its stratum.

    The random values and fractional ranks are both uniformly distributed, so equal-width ranges
    are balanced without sampling, however skewed the strata are.
    """
    num_ranges = _RANGES_PER_TASK * get_parallelism(keys.sparkSession)
    stratum = F.struct("key.stratum")
    random_value = uniform(seed, F.col("key"))
    ranked_keys = with_group_position(
        keys, stratum, F.floor(random_value * num_ranges), [random_value, "key"]
    )
    # A random offset per stratum keeps the small strata from all clustering in the middle.
    fraction = (F.col("position") + uniform(seed, stratum)) / F.col("group_size")
    fractional_ranks = scratch.store(
        ranked_keys.select("key", fraction.alias("fraction"))
    )
    return with_group_position(
        fractional_ranks,
        F.lit(True),
        F.floor(F.col("fraction") * num_ranges),
        ["fraction", "key"],
    )
