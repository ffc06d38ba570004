import pytest
from pyspark.sql import functions as F

from lotworth.llm.groups import with_group_aggregates


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_aggregates_to_exploded_rows_without_broadcast(spark, capsys, how):
    df = spark.range(3).select(
        "id", F.explode(F.sequence(F.lit(1), F.lit(100))).alias("key")
    )
    result_df = with_group_aggregates(df, "key", {"size": F.count("*")}, "id", how=how)
    assert [row.size for row in result_df.collect()] == [3] * 300
    result_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
