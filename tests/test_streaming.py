"""Streaming jobs fed in pieces, stopped and restarted: final tables equal the batch result."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from faresight.operators import kpis as K
from faresight.operators import quality as QL
from faresight.operators.cleaning import clean_fare_lines
from faresight.streaming import jobs as S
from faresight.streaming.sinks import UpdateLog

RAW_SCHEMA = (
    "file_id bigint, line_no bigint, received_at timestamp_ntz, airline string, source string, destination string, "
    "departure_date_and_time string, arrival_date_and_time string, duration string, stopovers string, travel_class string, "
    "booking_source string, booking_date string, days_before_departure string, base_fare string, tax_and_surcharge string, "
    "total_fare string"
)


def _line(file_id, line_no, hour, airline, base, total, received_day=1, dep="2025-04-10 08:00:00"):
    return (file_id, line_no, f"2025-01-0{received_day} {hour:02d}:00:00", airline, "DAC", "CGP", dep, None, "1.0",
            "Direct", "Economy", "Online", "2025-01-01", "9", base, "100", total)


# Made-up landed lines for the test: repeats, a resent file, tokens, blanks and bad fares.
PIECES = [
    [_line(1, 2, 1, "Alpha", "1000", "1100"), _line(1, 3, 1, " Beta ", "BDT 2,000.50", ""), _line(1, 2, 1, "Alpha", "1000", "1100")],
    [_line(2, 2, 3, "NA", "free", "900"), _line(2, 3, 3, "  ", "-500", "550", dep="not a date"), _line(9, 2, 4, "Gamma", "1.2.3", None)],
    [_line(3, 2, 6, "Alpha", "1000", "1100", received_day=3), _line(1, 3, 7, " Beta ", "BDT 2,000.50", "", received_day=3)],
]
FILES = [(1, "a.csv", "2025-01-01 00:00:00"), (2, "b.csv", "2025-01-01 02:00:00"), (3, "a.csv", "2025-01-02 00:00:00")]


def _write_pieces(spark, folder, pieces):
    for i, rows in enumerate(pieces):
        df = spark.createDataFrame(rows, RAW_SCHEMA.replace("received_at timestamp_ntz", "received_at string"))
        df = df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}")
        part = [p for p in __import__("os").listdir(f"{folder}/tmp{i}") if p.endswith(".parquet")][0]
        shutil.copy(f"{folder}/tmp{i}/{part}", f"{folder}/records/piece{i}.parquet")


def _setup(spark, scratch, pieces):
    __import__("os").makedirs(f"{scratch}/records")
    _write_pieces(spark, scratch, pieces)
    files = spark.createDataFrame(FILES, "file_id bigint, file_name string, landed_at string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz"))
    files.write.parquet(f"{scratch}/landing_files")
    return f"{scratch}/records", f"{scratch}/landing_files"


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_clean_to_staging_in_pieces_with_restart(spark, scratch):
    records, _ = _setup(spark, scratch, PIECES[:2])
    out = f"{scratch}/out"
    S.run_clean_to_staging(spark, records, out, max_files=1)
    _write_pieces(spark, scratch, PIECES)
    streamed = S.run_clean_to_staging(spark, records, out, max_files=1).drop("created_at")
    batch = clean_fare_lines(spark.read.parquet(records)).drop("created_at").select(*streamed.columns)
    assert _sorted(streamed.collect()) == _sorted(batch.collect())


def test_quality_counters_count_duplicates_across_pieces(spark, scratch):
    records, _ = _setup(spark, scratch, PIECES)
    streamed = S.run_quality_counters(spark, records, f"{scratch}/out", max_files=1).first()
    batch = QL.quality_report(clean_fare_lines(spark.read.parquet(records))).first()
    assert streamed == batch and batch["duplicates"] == 3


def test_dedupe_lines_and_late_split(spark, scratch):
    records, files = _setup(spark, scratch, PIECES)
    ids = {(r["file_name"], r["line_no"]): r["copies"] for r in S.run_dedupe_lines(spark, records, files, f"{scratch}/d", 1).collect()}
    assert ids == {("a.csv", 2): 3, ("a.csv", 3): 2, ("b.csv", 2): 1, ("b.csv", 3): 1}
    split = {r["file_id"]: (r["on_time_lines"], r["late_lines"]) for r in S.run_late_record_split(spark, records, files, f"{scratch}/l", 1).collect()}
    assert split == {1: (3, 1), 2: (2, 0), 3: (0, 1), 9: (0, 1)}


def test_running_kpi_equals_batch(spark, scratch):
    facts = spark.createDataFrame(
        [("A", "X", "Y", 10.0, 11.0), ("A", "X", "Z", 20.0, 22.0), ("B", "X", "Y", 5.0, 6.0), ("", "Y", "X", 1.0, 2.0)],
        "airline string, source string, destination string, base_fare double, total_fare double")
    for df in (facts.limit(2), facts.subtract(facts.limit(2))):
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/facts")
    streamed = S.run_complete_kpi(spark, f"{scratch}/facts", f"{scratch}/out", K.airline_kpi, max_files=1)
    assert _sorted(streamed.collect()) == _sorted(K.airline_kpi(facts).collect())


def test_quality_counters_and_line_copies_resume_after_a_stop(spark, scratch):
    records, files = _setup(spark, scratch, PIECES[:2])
    S.run_quality_counters(spark, records, f"{scratch}/q", max_files=1)
    S.run_dedupe_lines(spark, records, files, f"{scratch}/d", 1)
    S.run_late_record_split(spark, records, files, f"{scratch}/l", 1)
    _write_pieces(spark, scratch, PIECES)
    report = S.run_quality_counters(spark, records, f"{scratch}/q", max_files=1).first()
    assert report == QL.quality_report(clean_fare_lines(spark.read.parquet(records))).first()
    copies = S.run_dedupe_lines(spark, records, files, f"{scratch}/d", 1)
    assert _sorted(copies.select("file_name", "line_no", "copies").collect()) == [
        ("a.csv", 2, 3), ("a.csv", 3, 2), ("b.csv", 2, 1), ("b.csv", 3, 1)]
    split = S.run_late_record_split(spark, records, files, f"{scratch}/l", 1)
    assert _sorted(split.collect()) == [(1, 3, 1), (2, 2, 0), (3, 0, 1), (9, 0, 1)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hourly_fares_drop_lines_past_the_watermark_in_any_zone(spark, scratch, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        records, _ = _setup(spark, scratch, PIECES)
        S.run_hourly_fares(spark, records, f"{scratch}/out", max_files=1)
        # One line comes two days late, the other within two hours of the newest.
        late = [_line(4, 2, 1, "Alpha", "1", "2"), _line(4, 3, 6, "Alpha", "1", "2", received_day=3)]
        _write_pieces(spark, scratch, [*PIECES, late])
        hourly = S.run_hourly_fares(spark, records, f"{scratch}/out", max_files=1)
        found = {(r["hour_start"].day, r["hour_start"].hour): r["bookings"] for r in hourly.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {(1, 1): 3, (1, 3): 2, (1, 4): 1, (3, 6): 2, (3, 7): 1}


def test_update_log_reads_only_what_follows_the_last_stored_table(spark, scratch):
    log = UpdateLog(f"{scratch}/log", ["k"], compact_every=2)
    schema = "k string, n int"
    for epoch, rows in enumerate([[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)], [("c", 5)]]):
        for _ in range(2):  # every batch is replayed once
            log.write_batch(spark.createDataFrame(rows, schema), epoch)
    current = log.current(spark, spark.createDataFrame([], schema).schema)
    assert _sorted(current.collect()) == _sorted([("a", 3), ("b", 2), ("c", 5), (None, 4)])
    assert {f.split("epoch=")[1].split("/")[0] for f in current.inputFiles()} == {"3", "4"}


def test_daily_volume_and_fact_append_resume_after_a_stop(spark, scratch):
    from faresight.operators.enrich import build_fact
    from faresight.plans.jobs import ingest_lines

    records, _ = _setup(spark, scratch, PIECES[:1])
    S.run_daily_landing_volume(spark, records, f"{scratch}/vol", max_files=1)
    _write_pieces(spark, scratch, PIECES)
    volume = {r["day"].isoformat(): (r["lines"], r["files"]) for r in S.run_daily_landing_volume(spark, records, f"{scratch}/vol", 1).collect()}
    assert volume == {"2025-01-01": (6, 3), "2025-01-03": (2, 2)}

    ingest_lines(spark.read.parquet(records), f"{scratch}/staging", "2025-01-05 00:00:00")
    staged = spark.read.parquet(f"{scratch}/staging").drop("file_id", "line_no", "received_at")
    from faresight.operators.cleaning import type_extras
    staged = type_extras(staged)
    halves = staged.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(f"{scratch}/typed")
    S.run_fact_append(spark, f"{scratch}/typed", f"{scratch}/facts", max_files=1)
    halves[1].coalesce(1).write.mode("append").parquet(f"{scratch}/typed")
    streamed = S.run_fact_append(spark, f"{scratch}/typed", f"{scratch}/facts", max_files=1).drop("processed_at")
    batch = build_fact(spark.read.parquet(f"{scratch}/typed"), "2025-01-05 00:00:00").drop("processed_at")
    assert _sorted(streamed.collect()) == _sorted(batch.select(*streamed.columns).collect())
