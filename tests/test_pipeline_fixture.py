"""A small dirty CSV through ingest, validation, facts and KPIs, checked value by value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from faresight.operators import quality as QL
from faresight.plans.jobs import ingest_csv, ingest_lines, validate_staging
from faresight.plans import quality

# Made-up bookings for the test: padded and blank keys, currency text, a zero
# and a missing total, a lost minus sign, an 'NA' token, a bad date, a wrong
# total, and unparseable fares.
DIRTY_CSV = """Airline,Source,Destination,Departure Date & Time,Arrival Date & Time,Duration (hrs),Base Fare (BDT),Tax & Surcharge (BDT),Total Fare (BDT)
Alpha,DAC,CGP,2025-04-10 08:00:00,2025-04-10 09:00:00,1.0,1000,100,1100
" Alpha ",DAC,CGP,2025-03-31 23:59:59,2025-04-01 00:59:59,1.0,1000,100,1100
Beta,DAC,CXB,2025-06-01 00:00:00,2025-06-01 01:30:00,1.5,"BDT 2,000.50",199.50,
Beta,DAC,CXB,2025-12-15 00:00:00,2025-12-15 01:30:00,1.5,3000,300,0
,CGP,DAC,2025-01-15 23:00:00,2025-01-16 00:00:00,1.0,-500,50,550
Gamma,NA,DAC,2025-01-16 00:00:00,2025-01-16 02:00:00,2.0,4000,400,5000
Gamma,ZYL,DAC,not a date,,,1500,,1600
"  ",ZYL,DAC,2025-12-14 12:00:00,2025-12-14 13:00:00,1.0,800,80,880
Alpha,DAC,CGP,2025-07-31 10:00:00,2025-07-31 11:00:00,1.0,free,100,
Beta,DAC,CXB,2025-05-01 10:00:00,2025-05-01 11:30:00,1.5,1.2.3,100,900
"""
AS_OF = "2025-06-30 12:00:00"


def test_extra_columns_with_punctuation_pass_through(spark, scratch):
    path = f"{scratch}/extra.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("Airline,Source,Destination,Seat-No.,Fare Basis (code),R&D Flag,Base Fare (BDT),"
                "Tax & Surcharge (BDT),Total Fare (BDT)\nAlpha,DAC,CGP,12A,NA,Y,1000,100,\n")
    result = ingest_csv(spark, path, f"{scratch}/staging", AS_OF)
    row = spark.read.parquet(result.staging_path).first().asDict()
    assert (row["seat-no."], row["fare_basis"], row["randd_flag"], row["total_fare"]) == ("12A", None, "Y", 1100.0)
    assert result.preview.count() == 1


def test_validation_plans_raise_and_store_their_lists(spark, scratch):
    rows = [("", "X", "Y", None, 1.0, None), ("A", "X", "Y", 1.0, 1.0, 2.0)]
    spark.createDataFrame(rows, STAGING_SCHEMA).write.parquet(f"{scratch}/fare_staging.parquet")
    for plan in (quality.quality_gate, quality.validate_staging_quality):
        with pytest.raises(QL.QualityGateError):
            plan(spark, scratch)
        assert plan(spark, scratch, raise_on_failure=False).first()["passed"] is False
    quality.validate_staging_quality(spark, scratch, raise_on_failure=False, results_dir=f"{scratch}/validation")
    assert spark.read.parquet(f"{scratch}/validation/top_routes").first()["bookings"] == 2


STAGING_SCHEMA = "airline string, source string, destination string, base_fare double, tax_and_surcharge double, total_fare double"


def _report(spark, rows):
    return QL.quality_report(spark.createDataFrame(rows, STAGING_SCHEMA)).first()


def test_gate_thresholds(spark):
    ok = [("A", "X", "Y", 10.0, 1.0, 11.0)] * 9 + [("", "X", "Y", 12.0, 1.0, 13.0)]
    row = _report(spark, ok)
    assert row["quality_score"] == 90.0
    QL.enforce_gate(row)
    low = [(f"A{i}", "X", "Y", float(i), 1.0, i + 1.0) for i in range(89)] + [("", "X", "Y", float(i), 1.0, i + 1.0) for i in range(11)]
    with pytest.raises(QL.QualityGateError):
        QL.enforce_gate(_report(spark, low))


def test_issue_counting_edge_cases(spark):
    assert _report(spark, [("", "", "", None, 5.0, None)])["quality_score"] == -400.0
    neg = _report(spark, [("A", "X", "Y", -10.0, -1.0, -11.0)])
    assert (neg["negative_base_fare"], neg["negative_tax"], neg["negative_total_fare"], neg["quality_score"]) == (1, 1, 1, -200.0)
    same = _report(spark, [("A", "X", "Y", 10.0, 1.0, 11.0)] * 10)
    assert (same["duplicates"], same["quality_score"]) == (9, 100.0)
    assert _report(spark, [("A", "X", "Y", None, 1.0, 11.0)] * 2)["duplicates"] == 1
    nan = _report(spark, [("A", "X", "Y", float("nan"), 1.0, 11.0)])
    assert nan["null_base_fare"] == 1 and nan["inconsistent_totals"] == 0
    close = _report(spark, [("A", "X", "Y", 100.0, 0.0, 100.01), ("B", "X", "Y", 10.0, 0.0, 10.01)])
    assert close["inconsistent_totals"] == 1


def test_empty_and_missing_columns_fail_first(spark):
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    with pytest.raises(QL.EmptyTableError):
        validate_staging(empty)
    no_tax = spark.createDataFrame([("A", "X", "Y", 1.0, 1.0)], "airline string, source string, destination string, base_fare double, total_fare double")
    with pytest.raises(QL.MissingColumnsError, match="tax_and_surcharge"):
        validate_staging(no_tax)
    verdict = {r["column_name"]: r["present"] for r in QL.columns_verdict(no_tax).collect()}
    assert verdict == {"airline": True, "source": True, "destination": True, "base_fare": True,
                       "tax_and_surcharge": False, "total_fare": True}


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, None, 2.0), (3.0, None, 3.0), (4.0, None, float("nan"))],
                               "base_fare double, tax_and_surcharge double, total_fare double")
    prof = {r["column_name"]: r for r in QL.describe_fares(df).collect()}
    assert (prof["base_fare"]["p25"], prof["base_fare"]["p50"], prof["base_fare"]["p75"]) == (1.75, 2.5, 3.25)
    assert prof["tax_and_surcharge"]["stddev"] is None and prof["total_fare"]["count"] == 3


def test_exact_quartiles_with_a_hot_value(spark):
    # Made-up skewed fares: a third of the rows share one value.
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(500.0)).otherwise((F.col("id") * 7 % 1000).cast("double")).alias("base_fare")
    )
    values = sorted(r[0] for r in df.collect())
    n = len(values)

    def interpolated(p):
        h = p * (n - 1)
        lo, hi = int(h), min(int(h) + 1, n - 1)
        return values[lo] + (h - lo) * (values[hi] - values[lo])

    assert QL.exact_quantiles(df, ["base_fare"])["base_fare"] == pytest.approx([interpolated(p) for p in (0.25, 0.5, 0.75)])
