"""Train/test split utilities. The split is a column, so one scan serves both sets."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotworth.functions.columns import quoted
from lotworth.sources.tables import ROW_KEY

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT = 80
# In a three-way split, buckets in [FIT_PERCENT, TRAIN_PERCENT) are held out for validation.
FIT_PERCENT = 60
SEED = 42

_COPIES_PER_BLOCK = 10_000


def key_bucket(*keys: Column | str, seed: int = SEED) -> Column:
    """Hash the keys and seed into a deterministic bucket from 0 to 99.

    The bucket is the first eight hex digits of the MD5 of ``<key>|...|<seed>``, modulo 100,
    so it can be reproduced in any database.
    """
    digest = F.md5(F.concat_ws("|", *keys, F.lit(seed)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def assign_train_test(bucket: Column, train_percent: float = TRAIN_PERCENT) -> Column:
    return F.when(bucket < train_percent, TRAIN).otherwise(TEST)


def assign_train_validation_test(bucket: Column) -> Column:
    """Assign ``TRAIN``, ``VALIDATION`` or ``TEST``. The test set matches ``assign_train_test``."""
    return bucket_range_name(
        bucket, {TRAIN: FIT_PERCENT, VALIDATION: TRAIN_PERCENT, TEST: 100}
    )


def bucket_range_name(bucket: Column, upper_bounds: Mapping[str | int, int]) -> Column:
    """Return the first range name whose upper bound exceeds ``bucket``, evaluating it only once."""
    names = [
        next(name for name, bound in upper_bounds.items() if value < bound)
        for value in range(100)
    ]
    return F.get(F.lit(names), bucket)


def keyed_side(
    *keys: Column | str, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Assign a split by key hash, stable across runs and as other rows are added or removed."""
    return assign_train_test(key_bucket(*keys, seed=seed), train_percent)


def random_side(train_percent: float = TRAIN_PERCENT, seed: int = SEED) -> Column:
    """Assign each ``with_row_key`` row an independent random split, regardless of partitioning."""
    return assign_train_test(
        F.pmod(F.xxhash64(F.lit(seed), ROW_KEY), F.lit(10_000)) / 100, train_percent
    )


def with_deterministic_split(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add a random split column, ``side``, that is independent of row order and partitioning."""
    return (
        with_row_key(df)
        .withColumn("side", random_side(train_percent, seed))
        .drop(ROW_KEY)
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add the surrogate key ``ROW_KEY``, unless the source already provides it.

    Duplicate rows are counted and numbered, and the key hashes each row's values and number.
    Duplicates are therefore sampled independently and cannot skew the split ratio. This costs one
    shuffle of the distinct rows; use ``keyed_side`` to avoid it when the rows have an id.
    """
    if ROW_KEY in df.columns:
        return df
    columns = [quoted(name) for name in df.columns]
    duplicate_count = F.col("_copies")
    block_start = F.col("_first")
    block_size = _COPIES_PER_BLOCK
    blocks_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), duplicate_count, F.lit(block_size))),
        )
    )
    # Repartition the blocks of heavily duplicated rows before exploding them to avoid task skew.
    repartitioned_df = blocks_df.filter(duplicate_count > block_size).repartition(
        "_first", *columns
    )
    numbered_df = (
        blocks_df.filter(duplicate_count <= block_size)
        .unionByName(repartitioned_df)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    block_start,
                    F.least(block_start + (block_size - 1), duplicate_count),
                )
            ),
        )
    )
    return numbered_df.select(*columns, F.xxhash64(*columns, "_copy").alias(ROW_KEY))
