import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_same_rows, configured, get_executed_plan
from txrisk.operators.joins import find_hot_keys, salted_join

NUM_ROWS = 90_000
_SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share one account and another third have a null account."""
    account_expr = "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN CAST(id % 1000 AS STRING) END AS account"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr("id", account_expr)


@pytest.fixture
def table(rows):
    return rows.filter("account <> '7'").groupBy("account").agg(count("*").alias("n"))


def test_find_hot_keys_returns_only_skewed_keys(rows):
    assert len(find_hot_keys(rows, [["account"]]).digests) == 2
    assert find_hot_keys(rows, [["id"], ["account", "id"]]).digests == ()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, table, how):
    with configured(spark, _SHUFFLE_JOIN_CONF):
        salted_df = salted_join(
            rows, table, ["account"], how, find_hot_keys(rows, [["account"]])
        )
        assert_same_rows(salted_df, rows.join(table, "account", how))


def test_salting_spreads_hot_key_across_partitions(spark, rows, table):
    with configured(spark, _SHUFFLE_JOIN_CONF):
        joined_df = salted_join(
            rows, table, ["account"], hot=find_hot_keys(rows, [["account"]])
        )
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("n"))
            .collect()
        )
    assert max(size for _, size, _ in partition_stats) < NUM_ROWS / 4


def test_aqe_splits_skewed_partitions_of_unsalted_join(spark, rows, table):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, _SHUFFLE_JOIN_CONF | low_skew_thresholds):
        assert "skew=true" in get_executed_plan(salted_join(rows, table, ["account"]))
        assert "skew=true" not in get_executed_plan(rows.join(table, "account", "left"))
