"""Named tables in a data folder, read as batch or as a stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from faresight.runtime import is_directory

# Tables of the fare data set, stored as ``<folder>/<name>.parquet``.
LANDING_FILES = "landing_files"
FARE_RECORDS = "fare_records"
FARE_STAGING = "fare_staging"
FARE_FACTS = "fare_facts"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; filters and column selections push down into the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_partitioned(spark: SparkSession, path: str, text_columns: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Read a partitioned table, keeping the named partition values as text.

    Partition discovery would read a batch id such as 20250404 as a number;
    reading with the discovered schema, those columns set to string, keeps
    the stored text.
    """
    from pyspark.sql import types as T

    discovered = spark.read.parquet(path).schema
    schema = T.StructType([
        T.StructField(f.name, T.StringType(), f.nullable) if f.name in text_columns else f for f in discovered
    ])
    return spark.read.schema(schema).parquet(path)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    A table may be a folder of files or a single file; a single file is
    streamed from its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)
