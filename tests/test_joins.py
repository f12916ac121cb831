import pytest
from pyspark.sql.functions import spark_partition_id

from riskframe.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    hot_key_hashes,
    lookup_join,
)
from tests.support import assert_same_rows, get_executed_plan, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one join key and another third have a null key."""
    return spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN 'k' || id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 30_000, 2).selectExpr("'k' || id AS key", "id * 10 AS figure")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_join_matches_standard_join(spark, skewed, table, how, threshold):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined_df = lookup_join(skewed, table, "key", how)
        assert_same_rows(
            joined_df, skewed.join(table, "key", how).select(joined_df.columns)
        )
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (threshold == "-1")


def test_hot_keys_do_not_cause_partition_skew(spark, skewed, table):
    assert len(hot_key_hashes(skewed, "key")) == 2
    with settings(
        spark,
        {
            BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        partition_sizes = (
            lookup_join(skewed.repartition(8), table, "key")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 3_000


def test_fits_broadcast_accounts_for_string_length(spark):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1m"}):
        assert get_broadcast_threshold(spark) == 2**20
        assert fits_broadcast(spark.range(100).selectExpr("repeat('x', 10) AS key"))
        assert not fits_broadcast(
            spark.range(100).selectExpr("repeat('x', 20000) AS key")
        )
