"""Incremental jobs stopped part way and resumed give the same result as one run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faresight.operators.kpis import airline_kpi
from faresight.plans import incremental
from faresight.plans.incremental import append_loads, ingest_new_files, kpi_from_totals, merge_loads
from faresight.sources.tables import FARE_FACTS, FARE_RECORDS, LANDING_FILES, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_new_files_resume_equals_one_run(spark, small_dir, scratch):
    files = read_table(spark, small_dir, LANDING_FILES)
    records = read_table(spark, small_dir, FARE_RECORDS)
    assert ingest_new_files(spark, files, records, f"{scratch}/a", max_steps=1) == 1
    ingest_new_files(spark, files, records, f"{scratch}/a")
    assert ingest_new_files(spark, files, records, f"{scratch}/a") == 0
    ingest_new_files(spark, files, records, f"{scratch}/b")
    for part in ("committed", "staging"):
        a = spark.read.parquet(f"{scratch}/a/{part}").drop("created_at", "load")
        b = spark.read.parquet(f"{scratch}/b/{part}").drop("created_at", "load")
        assert _rows(a) == _rows(b.select(*a.columns))
    names = spark.read.parquet(f"{scratch}/a/committed").groupBy("file_name").count()
    assert names.where(F.col("count") > 1).count() == 0


def test_files_landing_between_runs_are_added(spark, small_dir, scratch):
    files = read_table(spark, small_dir, LANDING_FILES).dropDuplicates(["file_name"])
    records = read_table(spark, small_dir, FARE_RECORDS)
    first, second = (r["file_id"] for r in files.join(records, "file_id").select("file_id").distinct().orderBy("file_id").take(2))
    same_day = files.withColumn("landed_at", F.lit("2024-02-01 08:00:00").cast("timestamp_ntz"))
    ingest_new_files(spark, same_day.where(F.col("file_id") == first), records, f"{scratch}/s")
    ingest_new_files(spark, same_day.where(F.col("file_id").isin(first, second)), records, f"{scratch}/s")
    staged = {r["file_id"] for r in spark.read.parquet(f"{scratch}/s/staging").select("file_id").distinct().collect()}
    assert staged == {first, second}


def _kpi(df):
    return {r["airline"]: (r["booking_count"], round(r["avg_total_fare"], 6), round(r["avg_base_fare"], 6)) for r in df.collect()}


def test_each_load_is_added_once_and_in_order(spark, small_dir, scratch):
    facts = read_table(spark, small_dir, FARE_FACTS)
    loads = [tuple(r) for r in facts.select("processed_at", "batch_id").distinct().orderBy("processed_at", "batch_id").collect()]
    middle = F.lit(loads[len(loads) // 2][0])
    assert append_loads(facts.where(F.col("processed_at") < middle), scratch) < facts.count()
    assert merge_loads(spark, scratch, max_loads=2) == 2
    first = facts.where(F.concat(F.col("processed_at").cast("string"), F.lit(" "), F.col("batch_id")).isin([f"{t} {b}" for t, b in loads[:2]]))
    assert _kpi(kpi_from_totals(spark, scratch)) == _kpi(airline_kpi(first))
    append_loads(facts.where(F.col("processed_at") >= middle), scratch)
    assert merge_loads(spark, scratch) == len(loads) - 2 and merge_loads(spark, scratch) == 0
    assert _kpi(kpi_from_totals(spark, scratch)) == _kpi(airline_kpi(facts))


def test_a_stopped_merge_changes_nothing(spark, small_dir, scratch, monkeypatch):
    facts = read_table(spark, small_dir, FARE_FACTS)
    append_loads(facts, scratch)
    merge_loads(spark, scratch, max_loads=1)
    before = _kpi(kpi_from_totals(spark, scratch))

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "publish", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge_loads(spark, scratch)
    assert _kpi(kpi_from_totals(spark, scratch)) == before
    merge_loads(spark, scratch)
    assert _kpi(kpi_from_totals(spark, scratch)) == _kpi(airline_kpi(facts))


def test_lines_of_a_stopped_run_never_count(spark, small_dir, scratch, monkeypatch):
    files = read_table(spark, small_dir, LANDING_FILES).dropDuplicates(["file_name"])
    records = read_table(spark, small_dir, FARE_RECORDS)
    one = files.join(records, "file_id").select("file_id").first()[0]
    first = files.where(F.col("file_id") == one)
    without_lines = files.where(F.col("file_id") != one).limit(1).withColumn("file_id", F.lit(-1).cast("bigint"))

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            ingest_new_files(spark, first, records, scratch)
    assert incremental.loaded_lines(spark, scratch).count() == 0
    ingest_new_files(spark, without_lines, records, scratch)
    ingest_new_files(spark, first, records, scratch)
    assert incremental.loaded_lines(spark, scratch).count() == records.where(F.col("file_id") == one).count()
