"""Salted joins equal plain joins and spread a hot key over many tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalise
from paylens.operators.skew import hot_keys, salted_join


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key "hot" holds most of the big side, as identical copies;
    # NULL keys and keys without a partner are included.
    big_rows = [("hot", "same")] * 3000 + [(f"k{i}", f"v{i}") for i in range(200)] + [(None, "null")] * 5
    small_rows = [("hot", "h1"), ("hot", "h2")] + [(f"k{i}", f"s{i}") for i in range(0, 200, 2)] + [(None, "n")]
    big = spark.createDataFrame(big_rows, "id string, payload string").repartition(8)
    small = spark.createDataFrame(small_rows, "id string, info string")
    return big, small


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, how, broadcast_limit, tmp_path):
    big, small = skewed
    # A Parquet copy gives the small side a size estimate the planner can check.
    small.write.parquet(str(tmp_path / "small"))
    small = spark.read.parquet(str(tmp_path / "small"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        want = big.join(small, "id", how)
        got = salted_join(big, small, "id", how, fanout=16, min_share=0.01)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert ("_salt#" in plan) == (broadcast_limit == "-1")
        assert sorted(got.columns) == sorted(want.columns)
        assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_hot_keys_are_bounded_by_the_share(skewed):
    big, _ = skewed
    assert [r.id for r in hot_keys(big, "id", 0.01).collect()] == ["hot"]
    assert hot_keys(big, "id", 0.5).count() <= 2


def test_hot_key_rows_spread_over_salts(spark, skewed):
    big, small = skewed
    # Made-up rows: most have no key.
    no_key = spark.range(4000).selectExpr("cast(null as string) as id", "'none' as payload")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = salted_join(big.union(no_key), small, "id", "left", fanout=64, min_share=0.01)
        for key in ("id = 'hot'", "id is null"):
            sizes = [r["count"] for r in joined.where(key).groupBy(F.spark_partition_id()).count().collect()]
            assert len(sizes) >= 5 and max(sizes) <= sum(sizes) / 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
