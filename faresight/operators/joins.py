"""Small computed sides of joins, stored so that Spark knows their real size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from faresight.runtime import work_dir


def stored_side(small: DataFrame) -> DataFrame:
    """Write a computed join side to a new folder and read it back.

    Spark then plans the join by the side's bytes: a small one is broadcast, a
    large one is shuffled with skew handling. Each call stores current data, so
    nothing read earlier in the session is used again.
    """
    spark = small.sparkSession
    path = work_dir(spark, "join_side")
    small.write.parquet(path)
    return spark.read.schema(small.schema).parquet(path)
