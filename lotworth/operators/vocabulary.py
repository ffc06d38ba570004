"""Fit frequency-ordered vocabularies and use them to index categorical columns.

Each column's categories are indexed from 0 by descending count, then ascending code point.
Null and unseen values map to the number of categories. Strings are matched exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotworth.functions.columns import nested_literal
from lotworth.functions.predictions import label_index
from lotworth.operators.ranking import running_totals
from lotworth.roles import index_name
from lotworth.session import get_broadcast_threshold, get_parallelism
from lotworth.sources.storage import checkpoint_rows, stored
from lotworth.sources.tables import create_small_df

ENTRY_SCHEMA = "column_name string, category string, category_index bigint"

# Maximum category count and string length for inlining a vocabulary in the query plan.
INLINE_CATEGORIES = 512
INLINE_LENGTH = 256
# Number of most frequent categories to salt; any other category covers under 0.1% of the rows.
_SALTED_CATEGORIES = 1000
# Broadcast overhead per entry, excluding the category string.
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class InlineVocabulary:
    """A small, in-memory vocabulary. Indexing is a column expression and supports streaming."""

    labels: dict[str, list[str]]

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each column."""
        return df.withColumns(
            {
                index_name(name): label_index(
                    nested_literal(labels, "array<string>"), F.col(name)
                )
                for name, labels in self.labels.items()
            }
        )

    def indexes_of(self, column: str, values: Iterable[str | None]) -> list[int]:
        """Return the indexes that ``index`` would assign to these values of ``column``."""
        index_by_label = {
            label: index for index, label in enumerate(self.labels[column])
        }
        return [index_by_label.get(value, len(index_by_label)) for value in values]

    def to_table(self, spark: SparkSession) -> DataFrame:
        entries = [
            (name, label, index)
            for name, labels in self.labels.items()
            for index, label in enumerate(labels)
        ]
        return create_small_df(spark, entries, ENTRY_SCHEMA).coalesce(1)


@dataclass(frozen=True)
class TableVocabulary:
    """A vocabulary of any size, backed by a lookup table. Indexing takes one join per column.

    A column's categories are broadcast if their measured size is within the session's broadcast
    threshold. Otherwise a shuffle join is used, salting nulls and frequent categories.
    """

    columns: tuple[str, ...]
    entries: DataFrame

    def index(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add ``<column>_index`` for each column.

        The salt is derived from the ``key`` column if given, otherwise from the partition id.
        """
        salt_source = F.hash(key) if key else F.spark_partition_id()
        for name in self.columns:
            num_categories, size_in_bytes, hot_key_hashes = self._extents.get(
                name, (0, 0, [])
            )
            lookup_df = self.entries.filter(F.col("column_name") == name).select(
                F.col("category").alias("_category"),
                F.col("category_index").alias("_index"),
            )
            df = df.withColumn("_category", F.col(name).cast("string"))
            if size_in_bytes <= get_broadcast_threshold(df.sparkSession):
                df = df.join(F.broadcast(lookup_df), "_category", "left")
            else:
                df = _salted_join(df, lookup_df, hot_key_hashes, salt_source)
            index = F.coalesce("_index", F.lit(num_categories)).cast("double")
            df = df.withColumn(index_name(name), index).drop("_category", "_index")
        return df

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.entries.select(
            "column_name", "category", F.col("category_index").cast("long")
        )

    @cached_property
    def _extents(self) -> dict[str, tuple[int, int, list[int]]]:
        """The category count, size in bytes and hot key hashes for each column."""
        hot_key_hash = F.when(
            F.col("category_index") < _SALTED_CATEGORIES, F.xxhash64("category")
        )
        stats_df = self.entries.groupBy("column_name").agg(
            F.count("*"),
            F.sum(F.octet_length("category") + _ENTRY_BYTES),
            F.collect_list(hot_key_hash),
        )
        return {row.column_name: row[1:] for row in stats_df.collect()}


Vocabulary = InlineVocabulary | TableVocabulary


def count_categories(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute ``row_count`` per ``column_name`` and non-null ``category`` in a single pass.

    For pre-aggregated input, ``weight`` names the column that holds each group's row count.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    return (
        df.select(
            row_weight.alias("_size"), *[F.col(name).cast("string") for name in columns]
        )
        .unpivot("_size", list(columns), "column_name", "category")
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(F.sum("_size").alias("row_count"))
    )


def assign_category_indexes(counts_df: DataFrame) -> DataFrame:
    """Add ``category_index`` to the output of ``count_categories``. Scales to any cardinality."""
    sort_order = [F.desc("row_count"), "category"]
    ranked_df = running_totals(
        counts_df.withColumn("one", F.lit(1)), "column_name", sort_order, ["one"]
    )
    return ranked_df.select(
        *counts_df.columns, (F.col("running_one") - 1).alias("category_index")
    )


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Vocabulary:
    """Fit a vocabulary on the given columns: inline if small enough, otherwise table-backed."""
    if not columns:
        return InlineVocabulary({})
    counts_df = count_categories(df, columns, weight)
    if weight is None:
        # Large vocabularies read the counts twice, so checkpoint to avoid rescanning the input.
        counts_df = checkpoint_rows(counts_df)
    inline_entries = _collect_if_small(counts_df)
    if inline_entries is None:
        return TableVocabulary(
            tuple(columns), stored(assign_category_indexes(counts_df))
        )
    return _build_inline_vocabulary(
        sorted(inline_entries, key=lambda entry: (-entry.row_count, entry.category)),
        columns,
    )


def read_vocabulary(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> Vocabulary:
    """Load a vocabulary from ``to_table`` output saved as Parquet."""
    entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(path)
    inline_entries = _collect_if_small(entries_df)
    if inline_entries is None:
        return TableVocabulary(tuple(columns), entries_df)
    return _build_inline_vocabulary(
        sorted(inline_entries, key=lambda entry: entry.category_index), columns
    )


def fits_inline(labels: Column) -> Column:
    """Check whether an array of categories is small enough for an ``InlineVocabulary``."""
    within_length_limit = F.forall(
        labels, lambda label: F.length(label) <= INLINE_LENGTH
    )
    return (F.array_size(labels) <= INLINE_CATEGORIES) & within_length_limit


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, hot_key_hashes: list[int], salt_source: Column
) -> DataFrame:
    """Run a salted left join on ``_category``. A hash collision only salts an extra category."""
    hash_literals = ", ".join(f"{value}L" for value in hot_key_hashes) or "NULL"
    needs_salt = F.expr(
        f"_category IS NULL OR xxhash64(_category) IN ({hash_literals})"
    )
    num_salts = F.when(needs_salt, get_parallelism(df.sparkSession)).otherwise(1)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it might broadcast.
    return (
        df.withColumn("_salt", F.pmod(salt_source, num_salts))
        .join(replicated_df.hint("merge"), ["_category", "_salt"], "left")
        .drop("_salt")
    )


def _collect_if_small(entries_df: DataFrame) -> list[Row] | None:
    category_if_short = F.when(F.length("category") <= INLINE_LENGTH, F.col("category"))
    entries = entries_df.withColumn("category", category_if_short).head(
        INLINE_CATEGORIES + 1
    )
    can_inline = len(entries) <= INLINE_CATEGORIES and all(
        entry.category is not None for entry in entries
    )
    return entries if can_inline else None


def _build_inline_vocabulary(
    sorted_entries: list[Row], columns: Sequence[str]
) -> InlineVocabulary:
    return InlineVocabulary(
        {
            name: [e.category for e in sorted_entries if e.column_name == name]
            for name in columns
        }
    )
