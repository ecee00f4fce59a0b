"""Database tables over JDBC: overwrite or append, and parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators.cleaning import fares_without_nan


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
               batch_size: int = 10000, num_partitions: int | None = None) -> None:
    """Write a table; NaN fares go in as null, as databases cannot all hold NaN.

    ``overwrite`` drops and recreates the table (truncate where the dialect
    allows), ``append`` creates it when absent.
    """
    writer = fares_without_nan(df).write.mode(mode).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a whole table, in parallel range partitions over a numeric column.

    The bounds come from the table itself (one min/max query), so every row
    falls into exactly one partition.
    """
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)

