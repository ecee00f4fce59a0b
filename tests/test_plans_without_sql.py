"""Plans without reference SQL, checked against brute force, round trips or error bounds."""

from __future__ import annotations

import csv
import io
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from faresight.operators import kpis as K
from faresight.operators import quality as QL
from faresight.plans import cleaning, jobs, kpis, landing, model, quality
from faresight.sources.tables import FARE_FACTS, FARE_STAGING, LANDING_FILES, read_table
from faresight.streaming import jobs as streams


def test_header_fields_match_python_csv(spark, small_dir):
    files = read_table(spark, small_dir, LANDING_FILES).select("file_id", "header_line").collect()
    rule = ("SELECT x, replace(replace(lower(trim(regexp_replace(x, '\\s*\\([^)]*\\)', '', 'g'))), ' ', '_'), '&', 'and') "
            "FROM (SELECT unnest(?) AS x)")
    fields = [(f["file_id"], next(csv.reader(io.StringIO(f["header_line"])))) for f in files]
    clean = dict(duckdb.execute(rule, [sorted({raw for _, names in fields for raw in names})]).fetchall())
    want = {(file_id, pos): (raw, clean[raw]) for file_id, names in fields for pos, raw in enumerate(names, start=1)}
    got = {(r["file_id"], r["position"]): (r["raw_name"], r["clean_name"])
           for r in landing.normalize_header_names(spark, small_dir).collect()}
    assert got == want
    collisions = {(r["file_id"], r["clean_name"]): r["occurrences"] for r in landing.detect_header_collisions(spark, small_dir).collect()}
    counts = {}
    for (fid, _), (_, clean) in want.items():
        counts[(fid, clean)] = counts.get((fid, clean), 0) + 1
    assert collisions == {k: v for k, v in counts.items() if v > 1}


def test_null_tokens_scan_keeps_other_values(spark, small_dir):
    raw = read_table(spark, small_dir, "fare_records")
    scanned = cleaning.scan_raw_null_tokens(spark, small_dir)
    assert scanned.count() == raw.count() and scanned.columns == raw.columns
    tokens = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")
    for a, b in zip(raw.select("airline", "stopovers").collect(), scanned.select("airline", "stopovers").collect()):
        for x, y in zip(a, b):
            assert y == (None if x is None or x in tokens else x)


def test_approximate_quartiles_within_one_percent(spark, small_dir):
    staged = read_table(spark, small_dir, FARE_STAGING)
    approx = {r["column_name"]: r for r in quality.describe_fares_approx(spark, small_dir).collect()}
    exact = {r["column_name"]: r for r in quality.describe_fares(spark, small_dir).collect()}
    for c in ("base_fare", "tax_and_surcharge", "total_fare"):
        values = sorted(v for (v,) in staged.select(c).collect() if v is not None and not math.isnan(v))
        n = len(values)
        for p, q in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == approx[c][q]]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)
        for f in ("count", "mean", "min", "max"):
            assert approx[c][f] == pytest.approx(exact[c][f])


def test_route_medians_and_distinct_routes(spark, small_dir):
    facts = read_table(spark, small_dir, FARE_FACTS)
    per_route = {}
    for r in facts.select("source", "destination", "total_fare").collect():
        per_route.setdefault((r[0], r[1]), []).append(r[2])
    for r in kpis.route_fare_median_approx(spark, small_dir).collect():
        values = sorted(per_route[(r["source"], r["destination"])])
        n = len(values)
        assert r["booking_count"] == n
        ranks = [i for i, v in enumerate(values) if v == r["median_fare"]]
        assert min(abs(i - (n - 1) / 2) for i in ranks) <= max(1, 0.01 * n)
    exact = {a: len(s) for a, s in _routes_by_airline(facts).items()}
    for r in kpis.distinct_routes_per_airline_approx(spark, small_dir).collect():
        assert abs(r["distinct_routes"] - exact[r["airline"]]) <= 0.05 * exact[r["airline"]]


def _routes_by_airline(facts):
    out = {}
    for r in facts.select("airline", "source", "destination").collect():
        out.setdefault(r[0], set()).add((r[1], r[2]))
    return out


def test_record_issues_add_up_to_report(spark, small_dir, scratch):
    flagged = quality.flag_record_issues(spark, small_dir, quarantine_dir=f"{scratch}/q")
    report = QL.quality_report(cleaning.cleaned_lines(spark, small_dir)).first()
    assert flagged.agg(F.sum("issue_count")).first()[0] == sum(report[c] for c in QL.ISSUE_COUNTERS)
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == flagged.where(F.col("issue_count") > 0).count()


def test_staging_round_trip_is_exact(spark, small_dir):
    back = jobs.staging_round_trip(spark, small_dir, table_name="staging_round_trip_test")
    staged = read_table(spark, small_dir, FARE_STAGING)
    nanless = staged.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("base_fare", "tax_and_surcharge", "total_fare")})
    assert back.schema == nanless.schema
    assert back.exceptAll(nanless).count() == 0 and nanless.exceptAll(back).count() == 0


def test_reloads_equal_loading_each_day_once(spark, small_dir):
    files = read_table(spark, small_dir, LANDING_FILES)
    days = sorted({r[0] for r in files.select(F.to_date("landed_at")).collect()})
    once = jobs.reload_batch_idempotent(spark, small_dir, runs=[days])
    again = jobs.reload_batch_idempotent(spark, small_dir, runs=[days[:1], days, days[-1:], days[:1]])
    a = {r["batch_id"]: (r["fact_rows"], r["total_fare_sum"]) for r in once.collect()}
    b = {r["batch_id"]: (r["fact_rows"], r["total_fare_sum"]) for r in again.collect()}
    assert a.keys() == b.keys() and len(a) == len(days)
    assert all(isinstance(k, str) and len(k) == 8 for k in a)
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1])


def test_daily_batch_appends_only_on_a_passing_gate(spark, small_dir):
    row = jobs.run_daily_batch(spark, small_dir).first()
    assert row["passed"] == (row["quality_score"] >= 90)
    assert (row["fact_rows_appended"] > 0) == row["passed"]


def test_daily_batch_with_a_failing_gate_writes_no_facts(spark, scratch):
    # Made-up landed lines for the test: most of them carry no fares at all.
    lines = spark.createDataFrame(
        [(1, i, "2025-01-01 01:00:00", "Alpha", "DAC", "CGP", "2025-04-10", None, None, None, None, None, None, None,
          None if i % 2 else "100", None, None) for i in range(10)],
        "file_id bigint, line_no bigint, received_at string, airline string, source string, destination string, "
        "departure_date_and_time string, arrival_date_and_time string, duration string, stopovers string, "
        "travel_class string, booking_source string, booking_date string, days_before_departure string, "
        "base_fare string, tax_and_surcharge string, total_fare string",
    ).withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    files = spark.createDataFrame([(1, "a.csv", "2025-01-01 00:00:00")], "file_id bigint, file_name string, landed_at string") \
        .withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))
    import datetime as dt
    result = jobs.run_daily(spark, lines, files, dt.date(2025, 1, 1), f"{scratch}/w", f"{scratch}/w/facts", "2025-01-02 00:00:00")
    assert not result.passed and result.fact_rows_appended == 0
    from faresight.runtime import path_exists
    assert not path_exists(spark, f"{scratch}/w/facts") and not path_exists(spark, f"{scratch}/w/model")


def test_model_plans_on_real_facts(spark, small_dir):
    stats = jobs.retrain_fare_model(spark, small_dir).first()
    assert stats["mae"] < stats["baseline_mae"] / 5
    fitted = model.fit_fare_forest(spark, small_dir).first()
    assert fitted["num_trees"] == 100 and fitted["feature_count"] == len(model.assemble_features(spark, small_dir).first()["features"])
    preds = model.predict_holdout_fares(spark, small_dir)
    lo, hi = model.hash_train_test_split(spark, small_dir).where("side = 'train'").agg(F.min("total_fare"), F.max("total_fare")).first()
    assert preds.where((F.col("prediction") < lo) | (F.col("prediction") > hi)).count() == 0
    assert model.save_and_reload_model(spark, small_dir).first()["max_abs_diff"] == 0.0
    by_airline = model.model_mae_by_airline(spark, small_dir).collect()
    total = sum(r["test_rows"] for r in by_airline)
    weighted = sum(r["mae"] * r["test_rows"] for r in by_airline) / total
    assert weighted == pytest.approx(stats["mae"])
    scored = model.score_staged_bookings(spark, small_dir)
    assert scored.where(F.col("predicted_total").isNull()).count() == 0


def test_stream_fact_append_and_hourly(spark, small_dir):
    facts = streams.stream_fact_append(spark, small_dir).drop("processed_at")
    from faresight.operators.enrich import build_fact
    batch = build_fact(read_table(spark, small_dir, FARE_STAGING), "2025-01-01 00:00:00").drop("processed_at")
    assert facts.exceptAll(batch.select(*facts.columns)).count() == 0 and facts.count() == batch.count()
    hourly = streams.stream_hourly_fares_with_watermark(spark, small_dir)
    assert hourly.agg(F.sum("bookings")).first()[0] == read_table(spark, small_dir, "fare_records").count()
    assert hourly.where(F.col("hour_end") != F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_lead_time_bands_cover_every_dated_row(spark, small_dir):
    facts = read_table(spark, small_dir, FARE_FACTS)
    bands = K.lead_time_kpi(facts)
    assert bands.agg(F.sum("booking_count")).first()[0] == facts.where(F.col("days_before_departure").isNotNull()).count()
