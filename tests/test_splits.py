import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotworth import keyed_side, random_side
from lotworth.operators.splits import with_deterministic_split, with_row_key
from lotworth.plans.features import random_split
from lotworth.plans.ingest_sql import LOAD_CLEAN_TABLE_FROM_CSV
from lotworth.plans.training import train_and_evaluate_from_csv
from tests import markets
from tests.brute_force import bucket
from tests.compare import assert_same_rows, run_sql


def assert_80_20_split(assignments):
    size = len(assignments)
    assert (
        abs(assignments.count("test") - size / 5)
        <= 0.01 * size + 2 * math.sqrt(size) + 5
    )
    assert set(assignments) <= {"train", "test"}


@pytest.mark.parametrize("partitions", [1, 2, 4])
def test_keyed_split_depends_only_on_key(spark, partitions):
    rows = (
        spark.range(-100, 100, numPartitions=partitions)
        .select("id", keyed_side("id"))
        .collect()
    )
    assert dict(rows) == {
        n: "train" if bucket(n) < 80 else "test" for n in range(-100, 100)
    }


def test_random_split_is_reproducible_across_partition_counts(spark):
    keyed_dfs = (with_row_key(spark.range(20_000, numPartitions=n)) for n in (1, 5))
    first, second = (dict(df.select("id", random_side()).collect()) for df in keyed_dfs)
    assert first == second
    assert_80_20_split(list(first.values()))


def test_training_results_are_independent_of_partition_size(spark, tmp_path, configure):
    lines = [
        markets.csv_line(row)
        for row in markets.make_listings(2000) + [markets.make_car()] * 2000
    ]
    market = markets.write(
        tmp_path, listing_csv_lines=markets.make_export_rows({1: lines})
    )
    runs = []
    for partition_size in ("128m", "20k"):
        configure({"spark.sql.files.maxPartitionBytes": partition_size})
        runs.append(train_and_evaluate_from_csv(spark, market).collect())
    assert_same_rows(*runs, rel=1e-7)
    assert runs[0][0].test_rows == pytest.approx(800, abs=100)


def test_duplicates_are_preserved_and_split_independently_of_partitioning(spark):
    df = spark.range(75_000).select(
        F.when(F.col("id") >= 25_001, F.col("id") % 9000).alias("v")
    )
    split_rows = with_deterministic_split(df).collect()
    assert Counter(row.v for row in split_rows) == Counter(
        row.v for row in df.collect()
    )
    assert Counter(split_rows) == Counter(
        with_deterministic_split(df.repartition(5)).collect()
    )
    assert_80_20_split([row.side for row in split_rows])
    assert_80_20_split([row.side for row in split_rows if row.v is None])


def test_export_split_is_proportional_and_reproducible(spark, market):
    split_rows = random_split(spark, market).collect()
    assert_same_rows(
        [row[:-1] for row in split_rows], run_sql(market, LOAD_CLEAN_TABLE_FROM_CSV)
    )
    assert Counter(split_rows) == Counter(random_split(spark, market).collect())
    for column in ("year", "fuel"):
        for value in {row[column] for row in split_rows}:
            assert_80_20_split([row.side for row in split_rows if row[column] == value])
