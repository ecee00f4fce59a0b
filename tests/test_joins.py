"""Stored join sides: current data on every call, and a broadcast by real size."""

from __future__ import annotations

from pyspark.sql import functions as F

from faresight.operators.joins import stored_side


def test_each_call_sees_files_added_since(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    assert stored_side(spark.read.parquet(f"{scratch}/t").distinct()).count() == 3
    spark.range(3, 5).write.mode("append").parquet(f"{scratch}/t")
    assert stored_side(spark.read.parquet(f"{scratch}/t").distinct()).count() == 5


def test_a_small_side_is_broadcast(spark):
    big = spark.range(10000).withColumn("k", F.col("id") % 7)
    side = stored_side(big.groupBy("k").agg(F.max("id").alias("top")))
    joined = big.join(side, "k")
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10000
