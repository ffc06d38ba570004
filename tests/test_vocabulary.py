from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotworth.operators.ranking import running_totals
from lotworth.operators.vocabulary import (
    InlineVocabulary,
    TableVocabulary,
    fit_vocabulary,
    read_vocabulary,
)
from lotworth.sources.tables import create_small_df

LOW_CARDINALITY_VALUES = [
    "c",
    "c",
    "b",
    "a",
    "",
    "A",
    "Ａ",
    "\U0001f697",
    None,
    None,
    None,
]
HIGH_CARDINALITY_VALUES = (
    LOW_CARDINALITY_VALUES + ["hot"] * 1500 + [f"name {n % 1700}" for n in range(3000)]
)
LONG_VALUES = LOW_CARDINALITY_VALUES + ["x" * 5000, "x" * 5000 + "y"]


def create_category_df(spark, values):
    return create_small_df(
        spark, [[value, "same"] for value in values], "kind string, other string"
    )


@pytest.mark.parametrize(
    ("values", "form"),
    [
        (LOW_CARDINALITY_VALUES, InlineVocabulary),
        ([None], InlineVocabulary),
        (HIGH_CARDINALITY_VALUES, TableVocabulary),
        (LONG_VALUES, TableVocabulary),
    ],
    ids=["few", "none", "many", "long"],
)
def test_indexes_are_ordered_by_frequency_then_code_point(
    spark, tmp_path, as_if_large, values, form
):
    counts = Counter(value for value in values if value is not None)
    indexes = {
        value: n
        for n, value in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
    }
    test_values = [*values, "unseen", None]
    expected = Counter(
        (value, "same", indexes.get(value, len(indexes)), 0) for value in test_values
    )

    fitted = fit_vocabulary(create_category_df(spark, values), ["kind", "other"])
    fitted.to_table(spark).write.parquet(str(tmp_path / "saved"))
    for vocabulary in fitted, read_vocabulary(
        spark, str(tmp_path / "saved"), ["kind", "other"]
    ):
        assert isinstance(vocabulary, form)
        assert (
            Counter(vocabulary.index(create_category_df(spark, test_values)).collect())
            == expected
        )


@pytest.mark.parametrize(("threshold", "shuffled"), [("10m", 0), ("1k", 1), ("-1", 2)])
def test_only_columns_within_the_threshold_are_broadcast(
    spark, configure, capsys, threshold, shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    vocabulary = fit_vocabulary(
        create_category_df(spark, HIGH_CARDINALITY_VALUES), ["kind", "other"]
    )
    indexed_df = vocabulary.index(
        create_category_df(spark, ["hot", "c", "unseen", None])
    )
    indexed_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin") == 2 - plan.count("BroadcastHashJoin") == shuffled
    )
    actual = dict(indexed_df.select("kind", "kind_index").collect())
    assert actual == {"hot": 0, "c": 1, "unseen": 1708, None: 1708}


def test_supports_numeric_categories(spark):
    df = create_small_df(spark, [[10], [9], [4], [4]], "doors int")
    assert fit_vocabulary(df, ["doors"]).labels == {"doors": ["4", "10", "9"]}


@pytest.mark.parametrize("hot", ["hot", None])
def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, hot):
    df = create_category_df(spark, HIGH_CARDINALITY_VALUES + [None] * 1500).repartition(
        8
    )
    indexed_df = (
        fit_vocabulary(df, ["kind"])
        .index(df)
        .withColumn("task", F.spark_partition_id())
    )
    assert len({row.task for row in indexed_df.collect() if row.kind == hot}) > 1


def test_skewed_join_key_in_single_partition_is_salted_by_row_key(spark, as_if_large):
    vocabulary = fit_vocabulary(
        create_category_df(spark, HIGH_CARDINALITY_VALUES), ["kind"]
    )
    df = spark.range(400, numPartitions=1).withColumn("kind", F.lit("hot"))
    indexed_rows = (
        vocabulary.index(df, key="id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.id, row.kind_index) for row in indexed_rows) == [
        (n, 0) for n in range(400)
    ]
    assert len({row.task for row in indexed_rows}) > 1


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(900).selectExpr(
        "string(id % 3 = 0) AS kind", "id", "id % 7 AS amount"
    )
    rows = running_totals(df, "kind", [F.desc("id")], ["amount"]).collect()
    assert len(rows) == 900
    for row in rows:
        group = [other for other in rows if other.kind == row.kind]
        assert row.total_amount == sum(other.amount for other in group)
        assert row.running_amount == sum(
            other.amount for other in group if other.id >= row.id
        )
