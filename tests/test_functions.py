"""Column rules on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faresight.functions.money import parse_money
from faresight.functions.season import NON_PEAK_WITH_OFF_PEAK, is_peak, season_of
from faresight.functions.text import is_missing, strip_space
from faresight.functions.times import ISO_ONLY, ISO_THEN_SLASHES, parse_timestamp
from faresight.operators.cleaning import fill_and_trim_keys, repaired_total


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_missing_tokens_are_exact(spark):
    values = [None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>", " NA", "na", "-", " "]
    got = [r[0] for r in _one_col(spark, values).select(is_missing(F.col("v"))).collect()]
    assert got == [True] * 12 + [False] * 4


def test_strip_space_matches_python_strip(spark):
    values = ["\tAlpha\n", "  ", " Beta　", " x y ", "\x1fGamma\x1c", "﻿Delta", "plain"]
    got = [r[0] for r in _one_col(spark, values).select(strip_space(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


def test_fill_then_trim_keys(spark):
    df = spark.createDataFrame(
        [(None, "  ", "\tAlpha\n"), ("NA", "N/A ", "dac"), ("", "x", "None")], "airline string, source string, destination string"
    )
    once = fill_and_trim_keys(df)
    assert [tuple(r) for r in once.collect()] == [("Unknown", "", "Alpha"), ("Unknown", "N/A", "dac"), ("Unknown", "x", "Unknown")]


def test_fill_and_trim_is_stable_on_filled_and_stripped_keys(spark):
    # A blank key strips to '' and a padded token to the bare token; both read
    # as missing on a second pass, so stability holds only for other values.
    df = spark.createDataFrame([(None, "\tAlpha\n", "dac"), ("Beta", " x ", "Unknown")], "airline string, source string, destination string")
    once = fill_and_trim_keys(df)
    assert once.collect() == fill_and_trim_keys(once).collect()


@pytest.mark.parametrize("text, expected", [
    ("1,234.50", 1234.5), ("-5", 5.0), ("Tk. 500", 0.5), ("500.", 500.0), (".5", 0.5), (".", None),
    ("free", None), ("1.2.3", None), ("BDT 5,200.50", 5200.5), ("-BDT 7,892.00", 7892.0), ("1.25E7", 1.257),
    ("NaN", None), ("inf", None), ("12d", 12.0), ("৫২০০", None), ("NA", None), ("", None), (None, None),
])
def test_parse_money(spark, text, expected):
    got = _one_col(spark, [text]).select(parse_money(F.col("v"))).first()[0]
    assert got == expected


def test_repaired_total(spark):
    rows = [(10.0, 1.0, None), (10.0, 1.0, 0.0), (10.0, None, 0.0), (10.0, 1.0, 99.0), (float("nan"), 1.0, 0.0), (10.0, 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "b double, x double, t double")
    got = [r[0] for r in df.select(repaired_total(F.col("b"), F.col("x"), F.col("t"))).collect()]
    assert got == [11.0, 11.0, None, 99.0, None, 11.0]


@pytest.mark.parametrize("text, iso, multi", [
    ("2025-04-10 08:00:00", dt.datetime(2025, 4, 10, 8), dt.datetime(2025, 4, 10, 8)),
    ("2025-04-10T08:00:00", dt.datetime(2025, 4, 10, 8), dt.datetime(2025, 4, 10, 8)),
    ("2025-04-10", dt.datetime(2025, 4, 10), dt.datetime(2025, 4, 10)),
    (" 2025-04-10 08:00:00+06:00 ", dt.datetime(2025, 4, 10, 8), dt.datetime(2025, 4, 10, 8)),
    ("04/10/2025 08:00", None, dt.datetime(2025, 10, 4, 8)),
    ("10/13/2025 08:00", None, dt.datetime(2025, 10, 13, 8)),
    ("4/10/2025 08:00", None, None),
    ("2025-02-30 10:00:00", None, None),
    ("NaT", None, None), ("TBA", None, None), ("not a date", None, None), ("", None, None), (None, None, None),
])
def test_parse_timestamps(spark, text, iso, multi):
    row = _one_col(spark, [text]).select(
        parse_timestamp(F.col("v"), ISO_ONLY).alias("iso"), parse_timestamp(F.col("v"), ISO_THEN_SLASHES).alias("multi")
    ).first()
    assert (row["iso"], row["multi"]) == (iso, multi)


@pytest.mark.parametrize("when, season", [
    (dt.datetime(2025, 1, 1), "Winter_Holiday"), (dt.datetime(2025, 1, 15, 23, 59, 59), "Winter_Holiday"),
    (dt.datetime(2025, 12, 15), "Winter_Holiday"), (dt.datetime(2025, 12, 31), "Winter_Holiday"),
    (dt.datetime(2025, 4, 1), "Eid_ul_Fitr"), (dt.datetime(2025, 4, 30), "Eid_ul_Fitr"),
    (dt.datetime(2025, 6, 1), "Eid_ul_Adha_Summer"), (dt.datetime(2025, 7, 31), "Eid_ul_Adha_Summer"),
    (dt.datetime(2025, 1, 16), "Regular"), (dt.datetime(2024, 2, 29), "Regular"), (dt.datetime(2025, 3, 31), "Regular"),
    (dt.datetime(2025, 5, 1), "Regular"), (dt.datetime(2025, 5, 31), "Regular"), (dt.datetime(2025, 8, 1), "Regular"),
    (dt.datetime(2025, 12, 14), "Regular"), (None, "Unknown"),
])
def test_season_calendar(spark, when, season):
    df = spark.createDataFrame([(when,)], "ts timestamp_ntz")
    row = df.select(season_of(F.col("ts")).alias("s"), is_peak(season_of(F.col("ts"))).alias("p")).first()
    assert row["s"] == season
    assert row["p"] == (season not in ("Regular", "Unknown"))


def test_off_peak_is_peak_by_default_but_not_when_listed(spark):
    df = _one_col(spark, ["Off-Peak", "Regular", "Winter_Holiday"])
    got = df.select(is_peak(F.col("v")), is_peak(F.col("v"), NON_PEAK_WITH_OFF_PEAK)).collect()
    assert [tuple(r) for r in got] == [(True, False), (False, False), (True, True)]


def test_cleaning_keeps_a_line_whose_keys_are_all_blank(spark):
    from faresight.operators.cleaning import clean_fare_lines, drop_keyless

    raw = spark.createDataFrame([("  ", " ", "\t", "100", "10", "110"), (None, "NA", "", "1", "1", "2")],
                                "airline string, source string, destination string, base_fare string, "
                                "tax_and_surcharge string, total_fare string")
    cleaned = clean_fare_lines(raw, "2025-01-01 00:00:00").select("airline", "source", "destination").collect()
    assert [tuple(r) for r in cleaned] == [("", "", ""), ("Unknown", "Unknown", "Unknown")]
    assert drop_keyless(raw).count() == 1


def test_type_extras_casts_text_and_nulls_the_rest(spark):
    from faresight.operators.cleaning import type_extras

    df = spark.createDataFrame([(" 3.5 ", "2025-01-02", "12"), ("NA", "02/01/2025", "x")],
                               "duration string, booking_date string, days_before_departure string")
    rows = [tuple(r) for r in type_extras(df).collect()]
    assert rows == [(3.5, dt.date(2025, 1, 2), 12), (None, None, None)]
    assert dict(type_extras(df).dtypes) == {"duration": "double", "booking_date": "date", "days_before_departure": "bigint"}
