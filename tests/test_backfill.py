"""Days loaded into a lasting fact table: together, one by one, again, and after their lines changed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.plans import jobs
from faresight.plans.backfill import backfill_days, backfill_landing_days
from faresight.runtime import partition_values
from faresight.sources.releases import publish, read_release, release_paths
from faresight.sources.sinks import overwrite_table
from faresight.sources.tables import FARE_RECORDS, LANDING_FILES, read_partitioned, read_table

AS_OF = "2025-03-01 00:00:00"
LINE = ("file_id long, line_no long, received_at timestamp_ntz, airline string, source string, destination string, "
        "departure_date_and_time string, arrival_date_and_time string, duration string, stopovers string, travel_class string, "
        "booking_source string, booking_date string, days_before_departure string, base_fare string, tax_and_surcharge string, total_fare string")


def line(file_id, number, airline="Alpha", base="100"):
    """A made-up booking line."""
    return (file_id, number, dt.datetime(2025, 1, 1), airline, "DAC", "CGP", "2025-04-10 08:00:00", None, "1", "Direct", "Economy", "Web",
            "2025-01-01", "9", base, "10", None)


def landed(spark, *days):
    return spark.createDataFrame([(i, f"f{i}", dt.datetime(2025, 1, d, 9)) for i, d in enumerate(days, 1)], "file_id long, file_name string, landed_at timestamp_ntz")


def by_day(df):
    return {r["day"].day: tuple(r)[1:] for r in df.collect()}


def test_failing_and_empty_days_add_nothing_and_lose_what_they_had(spark, scratch):
    files = landed(spark, 1, 2, 3, 3)
    good = spark.createDataFrame([line(1, 2), line(1, 3, base="300"), line(2, 2), line(3, 2), line(4, 2), line(9, 2)], LINE)
    facts = f"{scratch}/facts"
    first = by_day(backfill_days(spark, good, files, facts, f"{scratch}/a", as_of=AS_OF))
    assert first == {1: (2, 100.0, True, 2, 2, 210.0), 2: (1, 100.0, True, 1, 3, pytest.approx(530 / 3)), 3: (2, 100.0, True, 2, 5, 150.0)}
    assert by_day(backfill_days(spark, good, files, facts, f"{scratch}/b", as_of=AS_OF)) == first
    changed = spark.createDataFrame([line(1, 2), line(2, 2, airline="  ", base="x"), line(2, 3)], LINE)
    again = by_day(backfill_days(spark, changed, files, facts, f"{scratch}/c", first=dt.date(2025, 1, 2), as_of=AS_OF))
    assert again == {2: (2, -50.0, False, 0, 2, 210.0), 3: (0, None, False, 0, 2, 210.0)}
    assert read_partitioned(spark, facts).select("batch_id").distinct().collect() == [("20250101",)]
    assert read_release(spark, f"{scratch}/c/kpis", "kpi_avg_fare_by_airline").first()["booking_count"] == 2
    nothing = backfill_days(spark, changed.limit(0), files, f"{scratch}/none", f"{scratch}/d", as_of=AS_OF)
    assert by_day(nothing) == {d: (0, None, False, 0, 0, None) for d in (1, 2, 3)}


def test_days_in_two_runs_or_alone_equal_one_run(spark, small_dir, scratch):
    whole = backfill_landing_days(spark, small_dir, fact_path=f"{scratch}/whole").collect()
    middle = sorted(r["day"] for r in whole)[len(whole) // 2]
    halves = f"{scratch}/halves"
    backfill_landing_days(spark, small_dir, last=middle, fact_path=halves)
    later = backfill_landing_days(spark, small_dir, first=middle, fact_path=halves).collect()
    expected = {r["day"]: r for r in whole}
    assert later and all(r["fact_rows_to_date"] == expected[r["day"]]["fact_rows_to_date"] for r in later)
    a, b = (read_partitioned(spark, f"{scratch}/{name}") for name in ("whole", "halves"))
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0
    records, files = read_table(spark, small_dir, FARE_RECORDS), read_table(spark, small_dir, LANDING_FILES)
    some = max(whole, key=lambda r: r["lines_read"])
    staged = jobs.ingest_lines(jobs.lines_of_days(records, files, [some["day"]]).select(*records.columns), f"{scratch}/one", AS_OF)
    verdict = jobs.validate_staging(spark.read.parquet(staged.staging_path), raise_on_failure=False).report.first()
    assert (staged.rows_read, verdict["quality_score"], verdict["passed"]) == (some["lines_read"], some["quality_score"], some["passed"])


def test_a_day_rerun_with_failing_lines_loses_its_facts(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "retrain", lambda facts, path: None)
    files, day, facts = landed(spark, 1), dt.date(2025, 1, 1), f"{scratch}/facts"
    assert jobs.run_daily(spark, spark.createDataFrame([line(1, 2)], LINE), files, day, f"{scratch}/a", facts, AS_OF).fact_rows_appended == 1
    bad = jobs.run_daily(spark, spark.createDataFrame([line(1, 2, base="x")], LINE), files, day, f"{scratch}/b", facts, AS_OF)
    assert not bad.passed and read_partitioned(spark, facts).count() == 0


def test_days_of_both_tables_count_once(spark, small_dir, scratch, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "refresh_kpis", lambda facts, path: seen.append(facts.groupBy("batch_id").count().collect()))
    monkeypatch.setattr(jobs, "retrain", lambda facts, path: None)
    days = [r["day"] for r in backfill_landing_days(spark, small_dir, fact_path=f"{scratch}/all").orderBy(F.desc("fact_rows_appended")).take(2)]
    for day in days:
        jobs.run_daily_batch(spark, small_dir, day, fact_path=f"{scratch}/facts")
    assert partition_values(spark, f"{scratch}/facts", "batch_id") == sorted(d.strftime("%Y%m%d") for d in days)
    own = {r["batch_id"]: r["count"] for r in read_partitioned(spark, f"{scratch}/facts").groupBy("batch_id").count().collect()}
    assert all({r["batch_id"]: r["count"] for r in seen[-1]}[b] == n for b, n in own.items())


def test_failed_writes_leave_tables_readable(spark, scratch):
    table = f"{scratch}/table"
    overwrite_table(spark.range(3), table)
    overwrite_table(spark.read.parquet(table).union(spark.range(1)), table)
    broken = spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(broken, table)
    assert spark.read.parquet(table).count() == 4
    publish(spark, scratch, {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, scratch, {"a": spark.range(7), "b": broken})
    publish(spark, scratch, {"b": read_release(spark, scratch, "b").union(spark.range(3))})
    open(f"{scratch}/_releases/000000003", "w").close()  # a list that is still being written
    assert [read_release(spark, scratch, name).count() for name in sorted(release_paths(spark, scratch))] == [1, 5]
    publish(spark, scratch, {"a": spark.range(9)})
    assert read_release(spark, scratch, "a").count() == 9
    with pytest.raises(FileNotFoundError):
        read_release(spark, scratch, "c")
