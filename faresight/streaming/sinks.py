"""Exactly-once streaming sinks and runners.

* Append streams use Spark's file sink, whose metadata log commits each
  micro-batch once, so readers see every row exactly once across restarts.
* Aggregations in update mode go to an :class:`UpdateLog`: each
  micro-batch's changed groups are written to a folder of their own, which a
  replay of the batch replaces, and the current table is the latest row per
  group. Now and then the whole current table is stored too, so that reads do
  not go back to the first batch.
* Small aggregations in complete mode publish the whole table after each
  micro-batch as a new version (:func:`publish_complete`); readers take the
  newest finished one (:func:`read_published`) and never meet a half-written
  table.

Superseded batches and versions stay in place for readers that still use
them; a storage retention rule may remove them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faresight.runtime import finished_folders

# Micro-batches between two stored copies of an update log's current table.
COMPACT_EVERY = 20


def batch_time() -> Column:
    """The micro-batch's own timestamp as wall-clock ``timestamp_ntz``: one value per piece."""
    return F.current_timestamp().cast("timestamp_ntz")


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink, processing what is available."""
    writer = (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


class UpdateLog:
    """A table kept as a log of per-batch group updates, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.changes, self.tables = f"{path}/changes", f"{path}/tables"
        self.keys = list(keys)
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.changes}/epoch={epoch_id}")
        if (epoch_id + 1) % self.compact_every == 0:
            table = self._latest(batch.sparkSession, batch.schema, before=epoch_id)
            table.write.mode("overwrite").parquet(f"{self.tables}/epoch={epoch_id}")

    def start(self, df: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            df.writeStream.outputMode("update").foreachBatch(self.write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )

    def _latest(self, spark: SparkSession, schema, before: int | None = None) -> DataFrame:
        """The latest row of every group, from the last table stored (``before`` a batch) and the changes since."""
        stored = [n for n in finished_folders(spark, self.tables, "epoch") if before is None or n < before]
        start = stored[-1] if stored else -1
        folders = [f"{self.changes}/epoch={n}" for n in finished_folders(spark, self.changes, "epoch") if n > start]
        rows = spark.createDataFrame([], schema).withColumn("epoch", F.lit(start))
        if stored:
            rows = spark.read.schema(schema).parquet(f"{self.tables}/epoch={start}").withColumn("epoch", F.lit(start))
        if folders:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", self.changes).parquet(*folders))
        values = [c for c in rows.columns if c not in self.keys and c != "epoch"]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "epoch").alias("v"))
        return latest.select(*self.keys, "v.*")

    def current(self, spark: SparkSession, schema) -> DataFrame:
        """The latest row of every group."""
        return self._latest(spark, schema)


def publish_complete(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run a complete-mode aggregation, publishing the full table after each micro-batch."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/version={epoch_id}")

    return (
        df.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest finished version of a published table; empty when there is none."""
    versions = finished_folders(spark, path, "version")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}")
