"""Tables that readers switch to all at once.

A release folder holds every written copy of its tables and a numbered list
file for each release. The list names the folder of every table, and is
created only after all of them are written. Readers open the newest list, so
they see the tables of one release together, old or new, and a failed job
leaves the last release as it was. A job may read the tables that it replaces.

Superseded copies stay for readers that still use them; a storage retention
rule may remove them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from faresight.runtime import path_exists

LISTS = "_releases"


def _file(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _read_list(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The folders that a list names; None while it is still being written."""
    fs, hpath = _file(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"))
    try:
        return json.loads(reader.readLine() or "")
    except ValueError:
        return None
    finally:
        reader.close()


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The highest number in use, and the folders of the newest finished release."""
    if not path_exists(spark, f"{root}/{LISTS}"):
        return 0, {}
    fs, folder = _file(spark, f"{root}/{LISTS}")
    numbers = sorted((int(s.getPath().getName()) for s in fs.listStatus(folder) if s.getPath().getName().isdigit()), reverse=True)
    for number in numbers:
        tables = _read_list(spark, f"{root}/{LISTS}/{number:09d}")
        if tables is not None:
            return numbers[0], tables
    return (numbers[0] if numbers else 0), {}


def release_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Where each table of the newest release is; empty before the first."""
    return {name: f"{root.rstrip('/')}/{folder}" for name, folder in _newest(spark, root.rstrip("/"))[1].items()}


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the newest release."""
    paths = release_paths(spark, root)
    if name not in paths:
        raise FileNotFoundError(f"no table {name!r} was released in {root}; there are {sorted(paths)}")
    return spark.read.parquet(paths[name])


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Write new contents of some tables and switch readers to all of them together.

    Tables of the release folder that aren't given stay as they are. Returns
    the paths of all tables of the new release. When two jobs publish at the
    same time, both succeed, one after the other.
    """
    root, folder = root.rstrip("/"), uuid.uuid4().hex
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    while True:
        number, current = _newest(spark, root)
        fs, hpath = _file(spark, f"{root}/{LISTS}/{number + 1:09d}")
        try:
            stream = fs.create(hpath, False)
        except Py4JJavaError as error:
            if path_exists(spark, f"{root}/{LISTS}/{number + 1:09d}"):  # another job took this number
                continue
            raise error
        stream.write(bytearray(json.dumps(current | {name: f"{folder}/{name}" for name in tables}).encode()))
        stream.close()
        return release_paths(spark, root)
