"""Table writes: overwrite, append, and overwrite of just the partitions written."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faresight.runtime import path_exists, rename


def _grouped_for(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Route each partition value's rows to few writers, so a partitioned write makes
    few files; adaptive execution still splits a very large value over several tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a folder, which then takes the place of ``path`` by renaming.

    The old folder, if there was one, stays as ``<path>.replaced-<id>``.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    exists = path_exists(spark, path)
    target = f"{path}.new-{run}" if exists else path
    write(target)
    if exists:
        rename(spark, path, f"{path}.replaced-{run}")
        rename(spark, target, path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df``, which may read the old one.

    The new rows are first written beside the table and then take its place by
    renaming, so a failed write leaves the old table whole. That one stays
    beside the new one, as ``<path>.replaced-<id>``, until a storage retention
    rule removes it. To switch several tables at once, see
    :mod:`faresight.sources.releases`.
    """
    def write(target: str) -> None:
        writer = _grouped_for(df, partition_by).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)

    replace_folder(df.sparkSession, path, write)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to the table at ``path``, creating it when absent; returns rows written.

    The row count is observed during the write itself, with no second pass.
    """
    seen = Observation("rows_written")
    # Observed after any exchange, in the write stage, so a retried map stage
    # never counts rows twice.
    writer = _grouped_for(df, partition_by).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get.get("rows", 0))


def empty_partition(table: DataFrame, path: str, column: str, value: str) -> None:
    """Replace one partition with no rows; ``table`` gives the columns."""
    table.drop(column).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> int:
    """Replace only the partitions present in ``df``; others stay. Returns rows written."""
    seen = Observation("rows_written")
    (
        _grouped_for(df, partition_by).observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return int(seen.get.get("rows", 0))
