"""Lines that arrive late, senders with their own date order, price levels and model promotion."""

from __future__ import annotations

import datetime as dt

import pytest
from faresight.operators.kpis import airline_price_index
from faresight.plans.backfill import backfill_days, catch_up_days, catch_up_late_lines
from faresight.plans.promotion import promote_better_fare_model
from faresight.plans.restaging import stage_with_sender_dates
from faresight.sources.releases import read_release
from faresight.sources.tables import FARE_RECORDS, LANDING_FILES, read_partitioned, read_table

AS_OF = "2025-03-01 00:00:00"
LINE = ("file_id long, line_no long, received_at timestamp_ntz, airline string, source string, destination string, "
        "departure_date_and_time string, arrival_date_and_time string, duration string, stopovers string, travel_class string, "
        "booking_source string, booking_date string, days_before_departure string, base_fare string, tax_and_surcharge string, total_fare string")


def line(file_id, day=1, hour=12, base="100", departure="2025-04-10 08:00:00", arrival=None, number=2):
    """A made-up booking line."""
    return (file_id, number, dt.datetime(2025, 1, day, hour), "Alpha", "DAC", "CGP", departure, arrival, "1", "Direct", "Economy", "Web",
            "2025-01-01", "9", base, "10", None)


def files(spark, *rows):
    return spark.createDataFrame([(i, s, dt.datetime(2025, 1, d, 9)) for i, s, d in rows], "file_id long, supplier string, landed_at timestamp_ntz")


def test_only_days_with_late_lines_run_again(spark, scratch):
    landed = files(spark, (1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "a", 4))
    lines = spark.createDataFrame([
        line(1), line(1, hour=23), line(1, day=2, hour=0),       # one late line
        line(2, day=2), line(2, day=1),                          # early, not late
        line(3, day=9), line(3, day=9),                          # nothing but late lines
        line(4, day=4), *[line(4, day=5, base="x")] * 9,         # late lines that fail the gate
        line(7, day=9)], LINE)                                   # of no known file
    facts = f"{scratch}/facts"
    first = {r["day"].day: (r["lines_read"], r["fact_rows_appended"]) for r in
             backfill_days(spark, lines, landed, facts, scratch, as_of=AS_OF, late_lines=False).collect()}
    assert first == {1: (2, 2), 2: (2, 2), 3: (0, 0), 4: (1, 1)}
    for _ in range(2):
        again = {r["day"].day: (r["late_lines"], r["passed"], r["fact_rows_appended"]) for r in
                 catch_up_days(spark, lines, landed, facts, scratch, AS_OF).collect()}
        assert again == {1: (1, True, 3), 3: (2, True, 2), 4: (9, False, 0)}
        stored = {r["batch_id"]: r["count"] for r in read_partitioned(spark, facts).groupBy("batch_id").count().collect()}
        assert stored == {"20250101": 3, "20250102": 2, "20250103": 2}
        assert read_release(spark, f"{scratch}/kpis", "kpi_avg_fare_by_airline").first()["booking_count"] == 7
    on_time = lines.where("received_at < '2025-01-01 13:00:00'")
    assert catch_up_days(spark, on_time, landed, facts, scratch, AS_OF).count() == 0
    assert read_partitioned(spark, facts).count() == 7


def test_catching_up_equals_loading_all_lines(spark, small_dir, scratch):
    report = {r["day"]: r for r in catch_up_late_lines(spark, small_dir, AS_OF, f"{scratch}/caught_up").collect()}
    whole = backfill_days(spark, read_table(spark, small_dir, FARE_RECORDS), read_table(spark, small_dir, LANDING_FILES),
                          f"{scratch}/whole", scratch, as_of=AS_OF).collect()
    assert report and all(r["late_lines"] > 0 for r in report.values())
    for day in whole:
        if day["day"] in report:
            found = report[day["day"]]
            assert (found["score_after"], found["passed_after"], found["facts_after"]) == (day["quality_score"], day["passed"], day["fact_rows_appended"])
    a, b = (read_partitioned(spark, f"{scratch}/{name}") for name in ("caught_up", "whole"))
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


def test_slash_dates_follow_their_sender(spark, scratch):
    landed = files(spark, (1, "day", 1), (2, "month", 1), (3, "month", 1), (4, "tie", 1))
    both = "05/04/2025 09:00"
    rows = [line(1, departure=both, arrival=" 25/04/2025 09:00 "),
            line(2, departure=both), line(3, departure="04/25/2025 09:00", arrival="25/04/2025 10:00"), line(3, departure="12/31/2025 09:00", number=3),
            line(4, departure=both, arrival="2025-04-05"), line(4, departure="31/02/2025 09:00", arrival="5/4/2025 09:00", number=3),
            line(8, departure=both, arrival="04/13/2025 00:00"), line(9, departure=both)]
    got = stage_with_sender_dates(spark.createDataFrame(rows, LINE), landed, f"{scratch}/staging", AS_OF)
    april, may = dt.datetime(2025, 4, 5, 9), dt.datetime(2025, 5, 4, 9)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 2, "day_first", april, dt.datetime(2025, 4, 25, 9), "Eid_ul_Fitr"),
        (2, 2, "month_first", may, None, "Regular"),
        (3, 2, "month_first", dt.datetime(2025, 4, 25, 9), None, "Eid_ul_Fitr"),
        (3, 3, "month_first", dt.datetime(2025, 12, 31, 9), None, "Winter_Holiday"),
        (4, 2, "day_first", april, dt.datetime(2025, 4, 5), "Eid_ul_Fitr"),
        (4, 3, "day_first", None, None, "Unknown"),
        (8, 2, "month_first", may, dt.datetime(2025, 4, 13), "Regular"),
        (9, 2, "month_first", may, None, "Regular")]
    staged = spark.read.parquet(f"{scratch}/staging")
    assert staged.count() == 8 and dict(staged.dtypes)["departure_date_and_time"] == "timestamp_ntz" and "date_order" not in staged.columns


def test_price_index_compares_equal_trips(spark):
    rows = [("Dear", "A", "B", "Economy", 120.0), ("Cheap", "A", "B", "Economy", 80.0), ("Cheap", "A", "B", "Economy", 100.0),
            ("Alone", "A", "C", "First", 900.0), ("Alone", "", "C", "First", 500.0), ("Free", "X", "Y", "Economy", 0.0),
            ("Dear", "A", "B", None, 5.0), ("Dear", "A", "B", "Economy", float("nan"))]
    facts = spark.createDataFrame(rows, "airline string, source string, destination string, travel_class string, total_fare double")
    got = {r[0]: tuple(r)[1:] for r in airline_price_index(facts).collect()}
    assert got == {"Dear": (1, 120.0, 100.0, pytest.approx(120)), "Cheap": (2, 90.0, 100.0, pytest.approx(90)),
                   "Alone": (2, 700.0, 700.0, pytest.approx(100)), "Free": (1, 0.0, 0.0, None)}
