"""Session helpers: where a job may write, and how it finds that place.

A cluster names one shared folder in ``spark.checkpoint.dir``. Every table a
job writes for its own use (staging, facts, KPI tables, models, streaming
checkpoints) goes below it, in a fresh sub-folder per run, so that lineage
can be cut and lost executors never take unrecoverable state with them.
The folder is only chosen here when the session leaves it unset, as in
local tests.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Settings the jobs are designed for: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast choice), RocksDB for large streaming
# state, and 128 MB scan splits.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "faresight", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS`; on a cluster the checkpoint folder
    comes from the cluster's own ``spark.checkpoint.dir``.

    ``shuffle_partitions`` should give partitions of roughly 100-200 MB of
    shuffled data at the target size (adaptive execution merges small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, a local one only if none is set.

    ``spark.checkpoint.dir`` is fixed when the session starts; when it is
    absent the SparkContext's checkpoint folder is used, and only when that
    is unset too, on a local master, is a new local folder chosen for it. A
    cluster without one is refused: its executors would not see local files.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="faresight-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/faresight/{name}-{uuid.uuid4().hex[:12]}"


def as_of_text(as_of: str | _dt.datetime | None) -> str:
    """ISO text of a wall-clock time, fixed once per job (now when not given).

    Callers cast the text to ``timestamp_ntz`` so the value never moves with
    the session or system time zone and never changes between actions.
    """
    if as_of is None:
        as_of = _dt.datetime.now()
    if isinstance(as_of, str):
        try:
            as_of = _dt.datetime.fromisoformat(as_of)
        except ValueError as exc:
            raise ValueError(f"as_of must be an ISO date and time, got {as_of!r}") from exc
    return as_of.replace(tzinfo=None).isoformat(sep=" ")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to a new name on the same file system."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(new_path)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not rename {path} to {new_path}")


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of a partitioned table's column for which it has a folder, empty ones included."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [status.getPath().getName() for status in listed]
    return sorted(unquote(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}="))


def finished_folders(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers n, ascending, of the folders ``<key>=<n>`` below ``path`` that Spark finished writing."""
    if not path_exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [status.getPath().getName() for status in listed]
    return sorted(int(n.split("=")[1]) for n in names if n.startswith(f"{key}=") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
