import pytest
from pyspark.sql import functions as F

from rentlens.operators.joins import materialized_lookup_join, lookup_join, salted_join
from rentlens.session import configured
from tests.support import assert_same_rows


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one join key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )


@pytest.mark.usefixtures("many_partitions")
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, skewed, capsys):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_thresholds):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df, capsys)


def test_small_materialized_lookup_is_broadcast_without_shuffle(skewed, capsys):
    plan = get_executed_plan(
        materialized_lookup_join(skewed, skewed.groupBy("key").count(), ["key"]), capsys
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_distributes_hot_key_and_matches_inner_join(spark):
    left_df = spark.range(150).selectExpr("id AS a", "if(id < 100, 0, id % 20) AS key")
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = salted_join(left_df, right_df, ["key"], tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.filter("key = 0").select(F.spark_partition_id()).distinct().count()
        > 3
    )
