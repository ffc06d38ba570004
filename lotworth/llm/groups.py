"""Per-key operations for skewed data, where a hot key may hold a large share of the rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotworth.functions.columns import alias_columns
from lotworth.llm.frames import make_struct
from lotworth.session import get_parallelism

# One salt per bit of a long, so a group's salts fit in a bitmask.
_NUM_SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    salt_by: Column | str,
    having: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Compute aggregates for each non-null ``key`` and join them back onto its rows.

    Rows in groups that fail ``having`` are dropped, or get nulls if ``how`` is "left". Rows are
    partially aggregated map-side, and the join is salted by ``salt_by``. Each group tracks which
    salts its rows use, so its aggregates are never replicated more times than it has rows.

    Neither side is ever broadcast. Both grow with the input, and Spark underestimates the size of
    exploded rows by using the size of their source files.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    agg_df = salted_df.groupBy(key).agg(
        *alias_columns(aggregates),
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    used_salts = F.filter(
        F.lit(list(range(_NUM_SALTS))), lambda salt: F.bit_get("_salts", salt) == 1
    )
    replicated_df = agg_df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left join to ``lookup_df`` (one row per ``key``), replicating its rows for each salt used."""
    num_salts = get_parallelism(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = lookup_df.join(salted_df.select(key, "_salt").distinct(), key)
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def with_group_position(
    df: DataFrame, group: Column, block: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Rows are ordered by ``block`` and then by ``order_by``. Each block is sorted independently and
    offset by the row count of the preceding blocks, so the group-wide window processes only one
    count per block. ``group`` and ``block`` must not be null; both are added as columns, and the
    result is partitioned by them. ``block_size`` is the number of rows in the block.
    """
    keys = ["group", "block"]
    keyed_df = df.withColumns({"group": group, "block": block})
    group_window = Window.partitionBy("group")
    size = F.col("block_size")
    blocks_df = (
        keyed_df.groupBy(*keys)
        .agg(F.count("*").alias("block_size"))
        .withColumn("position", F.sum(size).over(group_window.orderBy("block")) - size)
        .withColumn("group_size", F.sum(size).over(group_window))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return keyed_df.join(blocks_df, keys).withColumn(
        "position", F.col("position") + row_number - 1
    )


class TileSide(NamedTuple):
    """One side of a tiled comparison: rows matching ``where``, hashed into ``parts`` buckets."""

    where: Column
    parts: Column


def build_pair_tiles(
    df: DataFrame,
    key: str,
    entry: Column,
    bucket_by: str,
    left: TileSide,
    right: TileSide,
) -> DataFrame:
    """Return one row per pair of left and right buckets, with their entries as two arrays.

    Within a ``key``, each pair of left and right entries appears in exactly one row, so a task can
    compare them without materialising the cross join or holding the whole group in memory.
    """

    def assign_tiles(side: TileSide, other_side: TileSide) -> Column:
        bucket = F.pmod(F.hash(bucket_by), side.parts)

        def make_tile(other_bucket: Column) -> Column:
            row, column = (
                (bucket, other_bucket) if side is left else (other_bucket, bucket)
            )
            return make_struct(
                _tile=row * right.parts + column, _is_left=F.lit(side is left)
            )

        tiles = F.transform(F.sequence(F.lit(0), other_side.parts - 1), make_tile)
        return F.when(side.where, tiles).otherwise(F.array())

    assignments = F.concat(assign_tiles(left, right), assign_tiles(right, left))
    is_left = F.col("_is_left")
    value = F.col("_entry")
    return (
        df.select(key, entry.alias("_entry"), F.inline(assignments))
        .groupBy(key, "_tile")
        .agg(
            F.collect_list(F.when(is_left, value)).alias("left"),
            F.collect_list(F.when(~is_left, value)).alias("right"),
        )
        .filter((F.size("left") > 0) & (F.size("right") > 0))
        .drop("_tile")
    )
