"""Incremental batch jobs with durable progress: new-files-only ingest and KPI merging.

Both keep their progress in a store folder on shared storage and commit
each step only after its data is written, so a job stopped at any point
and started again from the store neither loses nor repeats work. Readers
see committed steps only.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators.cleaning import clean_fare_lines
from faresight.operators.joins import stored_side
from faresight.plans import REPORT_AS_OF
from faresight.runtime import partition_values, path_exists, work_dir
from faresight.sources.releases import publish, release_paths
from faresight.sources.sinks import append_table
from faresight.sources.tables import FARE_FACTS, FARE_RECORDS, LANDING_FILES, read_partitioned, read_table

_COMMITTED_SCHEMA = "file_id bigint, file_name string, step string, load string"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def quarter_of(ts: Column) -> Column:
    """Step key of a timestamp: its calendar quarter as 'YYYYQn'."""
    return F.concat(F.year(ts).cast("string"), F.lit("Q"), F.quarter(ts).cast("string"))


def pending_files(files: DataFrame, committed: DataFrame) -> DataFrame:
    """Files still to load: names not committed yet, each name's first delivery only.

    Deliveries are ordered by ``landed_at`` then ``file_id``; a later file with
    an already seen name is a resend and is skipped. The step of a file is the
    calendar quarter it landed in.
    """
    fresh = files.join(committed.select("file_name"), "file_name", "left_anti")
    first = F.row_number().over(Window.partitionBy("file_name").orderBy("landed_at", "file_id"))
    return (
        fresh.withColumn("_first", first).where(F.col("_first") == 1).drop("_first")
        .withColumn("step", quarter_of(F.col("landed_at")))
        .select("file_id", "file_name", "step")
    )


def ingest_new_files(spark: SparkSession, files: DataFrame, records: DataFrame, store: str,
                     max_steps: int | None = None, as_of: str | _dt.datetime | None = None) -> int:
    """Load files not loaded before into staging; returns the number of steps loaded.

    One run loads every pending step (landing quarter), or the first
    ``max_steps`` of them, as a run stopped early would. The cleaned lines go
    to ``<store>/staging`` under a ``load`` id of their own; only then are the
    files recorded with that id in ``<store>/committed``. Readers take only
    lines of recorded loads (:func:`loaded_lines`), so what a stopped run left
    behind never counts, whatever the next run loads.
    """
    committed_path, staging_path = f"{store}/committed", f"{store}/staging"
    committed = _read_or_empty(spark, committed_path, _COMMITTED_SCHEMA)
    todo = pending_files(files.select("file_id", "file_name", "landed_at"), committed)
    steps = [r[0] for r in todo.select("step").distinct().orderBy("step").collect()]
    if max_steps is not None:
        steps = steps[:max_steps]
    if not steps:
        return 0
    load = uuid.uuid4().hex
    run_files = stored_side(todo.where(F.col("step").isin(steps)).withColumn("load", F.lit(load)))
    lines = records.join(run_files.select("file_id", "load"), "file_id")
    append_table(clean_fare_lines(lines, as_of), staging_path, ["load"])
    _commit(run_files, committed_path)
    return len(steps)


def _commit(run_files: DataFrame, committed_path: str) -> None:
    """Record a run's files, at once and together: names of files are few enough for one written file."""
    run_files.coalesce(1).write.mode("append").parquet(committed_path)


def loaded_lines(spark: SparkSession, store: str) -> DataFrame:
    """The staged lines of all recorded loads, without what stopped runs left behind."""
    committed = _read_or_empty(spark, f"{store}/committed", _COMMITTED_SCHEMA)
    if not partition_values(spark, f"{store}/staging", "load"):
        return spark.createDataFrame([], "file_id bigint, load string")
    staged = read_partitioned(spark, f"{store}/staging", ("load",))
    return staged.where(F.col("load").isin([r[0] for r in committed.select("load").distinct().collect()]))


def ingest_new_files_only(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Ingest every landed file once by name, stopping after a few steps and resuming.

    Output: one row per loaded file with its number of landed lines (repeats
    included; 0 for a file without lines).
    """
    store = work_dir(spark, "new_files")
    files = read_table(spark, data_dir, LANDING_FILES)
    records = read_table(spark, data_dir, FARE_RECORDS)
    ingest_new_files(spark, files, records, store, max_steps=stop_after, as_of=REPORT_AS_OF)
    ingest_new_files(spark, files, records, store, as_of=REPORT_AS_OF)
    committed = spark.read.parquet(f"{store}/committed")
    lines = loaded_lines(spark, store).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        committed.join(lines, "file_id", "left")
        .select("file_id", "file_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    )


INGEST_NEW_FILES_ONLY_SQL = (
    "WITH firsts AS (SELECT file_id, file_name FROM (SELECT *, row_number() OVER (PARTITION BY file_name "
    "ORDER BY landed_at, file_id) AS rn FROM landing_files) WHERE rn = 1) "
    "SELECT f.file_id, f.file_name, count(r.file_id) AS lines FROM firsts f LEFT JOIN fare_records r "
    "USING (file_id) GROUP BY f.file_id, f.file_name"
)


# The KPI's running totals per airline after each load: rows, and sums and counts of the two fares.
TOTALS = ("rows", "sum_base", "n_base", "sum_total", "n_total")
_STEPS_SCHEMA = "airline string, batch_id string, processed_at timestamp_ntz, rows bigint, sum_base double, n_base bigint, sum_total double, n_total bigint"
_LOADS_SCHEMA = "batch_id string, processed_at timestamp_ntz, append string"
LOAD_ORDER = ("processed_at", "batch_id")


def append_loads(facts: DataFrame, store: str) -> int:
    """Append fact rows to the store and record their loads in its log; returns rows written.

    A load is one (batch_id, processed_at). The log names the folder of each, so
    that merges find new loads without reading old facts. It is written last,
    so rows of a stopped append never count.
    """
    append = uuid.uuid4().hex
    path = f"{store}/facts/{append}"
    written = append_table(facts, path)
    loads = facts.sparkSession.read.schema(facts.schema).parquet(path).select(*LOAD_ORDER).distinct()
    loads.select("batch_id", "processed_at", F.lit(append).alias("append")).coalesce(1).write.mode("append").parquet(f"{store}/loads")
    return written


def load_deltas(facts: DataFrame) -> DataFrame:
    """Per load and airline: rows and fare sums, the unit a merge step adds to the totals."""
    base = F.when(~F.isnan("base_fare"), F.col("base_fare"))
    total = F.when(~F.isnan("total_fare"), F.col("total_fare"))
    return facts.where(F.col("airline").isNotNull()).groupBy("batch_id", "processed_at", "airline").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(base).alias("sum_base"), F.count(base).alias("n_base"),
        F.sum(total).alias("sum_total"), F.count(total).alias("n_total"),
    )


def _released(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    paths = release_paths(spark, f"{store}/kpi")
    return spark.read.parquet(paths[name]) if name in paths else spark.createDataFrame([], schema)


def _latest(steps: DataFrame) -> DataFrame:
    """The totals of every airline after its last load."""
    order = F.struct(*LOAD_ORDER, "rows")
    return steps.groupBy("airline").agg(*[F.max_by(c, order).alias(c) for c in TOTALS])


def merge_loads(spark: SparkSession, store: str, max_loads: int | None = None) -> int:
    """Add the loads not applied yet to the airline totals, one after the other; returns their number.

    Loads are taken from the log in order of ``processed_at``, then
    ``batch_id``, all or the first ``max_loads``, and only the folders that hold
    them are read. Each gives every airline in it a new row of totals. These and
    the list of applied loads are released together, so a run stopped at any
    point leaves the last totals current, and no load is added twice.
    """
    steps = _released(spark, store, "steps", _STEPS_SCHEMA)
    applied = _released(spark, store, "applied", _LOADS_SCHEMA)
    pending = _read_or_empty(spark, f"{store}/loads", _LOADS_SCHEMA).join(applied, ["batch_id", "processed_at", "append"], "left_anti")
    pending = pending.select("batch_id", "processed_at", "append").orderBy(*LOAD_ORDER, "append")
    pending = stored_side(pending if max_loads is None else pending.limit(max_loads))
    folders = [r[0] for r in pending.select("append").distinct().collect()]
    if not folders:
        return 0
    facts = spark.read.parquet(*[f"{store}/facts/{folder}" for folder in folders])
    deltas = load_deltas(facts.join(pending, list(LOAD_ORDER), "left_semi"))
    # Rows of totals, not facts: one for each airline and load.
    earlier = _latest(steps).select("airline", F.lit(None).cast("string").alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("processed_at"), *TOTALS)
    so_far = Window.partitionBy("airline").orderBy(*[F.col(c).asc_nulls_first() for c in LOAD_ORDER])
    added = earlier.unionByName(deltas).select("airline", *[F.col(c) for c in ("batch_id", "processed_at")], *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    publish(spark, f"{store}/kpi", {"steps": steps.unionByName(added.where("processed_at is not null")), "applied": applied.unionByName(pending)})
    return pending.count()


def kpi_from_totals(spark: SparkSession, store: str) -> DataFrame:
    """The airline KPI after the loads applied so far."""
    return _latest(_released(spark, store, "steps", _STEPS_SCHEMA)).select(
        "airline",
        F.try_divide(F.col("sum_base"), F.col("n_base")).alias("avg_base_fare"),
        F.try_divide(F.col("sum_total"), F.col("n_total")).alias("avg_total_fare"),
        F.col("rows").cast("bigint").alias("booking_count"),
    )


def incremental_kpi_merge(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Maintain the airline KPI by adding each new load to stored running totals.

    The facts are appended year by year as they were processed. Each year's
    loads are merged in two runs, the first of which stops after a few; the
    result equals the airline KPI over the whole fact table.
    """
    store = work_dir(spark, "airline_kpi")
    facts = read_table(spark, data_dir, FARE_FACTS)
    for (year,) in facts.select(F.year("processed_at").alias("year")).distinct().orderBy("year").collect():
        append_loads(facts.where(F.year("processed_at") == year), store)
        merge_loads(spark, store, stop_after)
        merge_loads(spark, store)
    return kpi_from_totals(spark, store)
