"""Rewrites of the whole fact table: new season labels and standard names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.operators.spelling import standard_names, with_standard_names
from faresight.plans.maintenance import relabel_seasons, standardize_key_names
from faresight.sources.releases import publish, read_release
from faresight.sources.tables import FARE_FACTS, read_table

# A made-up holiday that crosses new year, before a made-up spring week.
CALENDAR = (("New_Year", (12, 30), (1, 2)), ("Spring", (1, 2), (3, 7)))


@pytest.fixture()
def facts(spark):
    days = [dt.datetime(2024, 12, 30), dt.datetime(2025, 1, 2, 23), dt.datetime(2025, 1, 3), dt.datetime(2025, 3, 8), None, None]
    labels = ["Winter_Holiday", "Winter_Holiday", "Off-Peak", "Regular", "Unknown", "Unknown"]
    return spark.createDataFrame([(d, s, s == "Winter_Holiday", 100.0 * i) for i, (d, s) in enumerate(zip(days, labels))],
                                 "departure_date_and_time timestamp_ntz, season string, is_peak_season boolean, total_fare double")


def test_relabelled_facts_replace_the_old_ones(spark, facts, scratch):
    changes = relabel_seasons(facts, scratch, CALENDAR)
    assert sorted(map(tuple, changes.collect())) == [
        ("Off-Peak", False, "Spring", True, 1), ("Regular", False, "Regular", False, 1),
        ("Unknown", False, "Unknown", False, 2), ("Winter_Holiday", True, "New_Year", True, 2)]
    stored = read_release(spark, scratch, FARE_FACTS)
    assert stored.columns == facts.columns and stored.count() == 6
    again = relabel_seasons(stored, scratch, CALENDAR)
    assert again.where("old_season <> new_season or old_is_peak <> new_is_peak").count() == 0
    kpi = {r["season"]: (r["avg_fare"], r["booking_count"]) for r in read_release(spark, scratch, "kpi_seasonal_variation").collect()}
    assert kpi == {"New_Year": (50.0, 2), "Spring": (200.0, 1), "Regular": (300.0, 1), "Unknown": (450.0, 2)}


def test_a_failed_relabelling_keeps_the_old_facts(spark, facts, scratch):
    publish(spark, scratch, {FARE_FACTS: facts})
    stored = read_release(spark, scratch, FARE_FACTS)
    broken = stored.withColumn("total_fare", F.when(F.col("total_fare") < 400, F.col("total_fare")).otherwise(F.raise_error(F.lit("made to fail"))))
    with pytest.raises(Exception, match="made to fail"):
        relabel_seasons(broken, scratch, CALENDAR)
    assert sorted(r["season"] for r in read_release(spark, scratch, FARE_FACTS).collect()) == sorted(r["season"] for r in facts.collect())


def test_standard_names_are_stable(spark, scratch):
    rows = [("Air A", "DAC", "CGP"), ("Air A", "dac", "CGP"), ("air  a", "DAC ", "cgp"), ("Air\tA", "", "Unknown"), ("B", "", None), ("b", "X", None)]
    facts = spark.createDataFrame(rows, "airline string, source string, destination string")
    names = {(r["field"], r["spelling"]): (r["standard_name"], r["bookings"]) for r in standard_names(facts).collect()}
    assert names == {
        ("airline", "Air A"): ("Air A", 2), ("airline", "air  a"): ("Air A", 1), ("airline", "Air\tA"): ("Air A", 1),
        ("airline", "B"): ("B", 1), ("airline", "b"): ("B", 1), ("airport", "DAC"): ("CGP", 0), ("airport", ""): ("", 2)} | {
        ("airport", s): (n, k) for s, n, k in [("DAC", "DAC", 1), ("dac", "DAC", 1), ("DAC ", "DAC", 1), ("CGP", "CGP", 2), ("cgp", "CGP", 1), ("Unknown", "Unknown", 1), ("X", "X", 1)]}
    standard = with_standard_names(facts, standard_names(facts))
    assert standard.columns == facts.columns and standard.count() == 6
    assert standard_names(standard).where("spelling <> standard_name").count() == 0


def test_facts_are_stored_under_standard_names(spark, small_dir, scratch):
    names = standardize_key_names(spark, small_dir, scratch)
    facts, stored = read_table(spark, small_dir, FARE_FACTS), read_release(spark, scratch, FARE_FACTS)
    assert stored.count() == facts.count() and stored.columns == facts.columns
    totals = {r["field"]: r["bookings"] for r in names.groupBy("field").agg(F.sum("bookings").alias("bookings")).collect()}
    assert totals == {"airline": facts.count(), "airport": 2 * facts.count()}
    kept = {r["standard_name"] for r in names.where("field = 'airline'").select("standard_name").distinct().collect()}
    assert {r["airline"] for r in stored.select("airline").distinct().collect()} == kept
