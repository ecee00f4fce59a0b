"""Plans against the reference SQL beside them, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from faresight.plans import cleaning, facts, incremental, kpis, landing, maintenance, model, quality, restaging
from faresight.streaming import jobs as streams

PAIRS = {
    "reconcile_landing_manifest": (landing.reconcile_landing_manifest, landing.RECONCILE_LANDING_MANIFEST_SQL),
    "fill_and_trim_keys": (cleaning.fill_and_trim_keys, cleaning.FILL_AND_TRIM_KEYS_SQL),
    "parse_money_fields": (cleaning.parse_money_fields, cleaning.PARSE_MONEY_FIELDS_SQL),
    "repair_total_fare": (cleaning.repair_total_fare, cleaning.REPAIR_TOTAL_FARE_SQL),
    "parse_departure_times": (cleaning.parse_departure_times, cleaning.PARSE_DEPARTURE_TIMES_SQL),
    "parse_times_multi_format": (cleaning.parse_times_multi_format, cleaning.PARSE_TIMES_MULTI_FORMAT_SQL),
    "drop_keyless_records": (cleaning.drop_keyless_records, cleaning.DROP_KEYLESS_RECORDS_SQL),
    "audit_stamp_rows": (cleaning.audit_stamp_rows, cleaning.AUDIT_STAMP_ROWS_SQL),
    "preview_first_rows": (cleaning.preview_first_rows, cleaning.PREVIEW_FIRST_ROWS_SQL),
    "stage_row_accounting": (cleaning.stage_row_accounting, cleaning.STAGE_ROW_ACCOUNTING_SQL),
    "cleaned_lines": (cleaning.cleaned_lines, cleaning.INGEST_RAW_TO_STAGING_SQL),
    "quality_report": (quality.quality_report, quality.QUALITY_REPORT_SQL),
    "validate_staging_quality": (quality.validate_staging_quality, quality.VALIDATE_STAGING_QUALITY_SQL),
    "quality_gate": (quality.quality_gate, quality.QUALITY_GATE_SQL),
    "require_nonempty": (quality.require_nonempty, quality.REQUIRE_NONEMPTY_SQL),
    "blank_key_counts": (quality.blank_key_counts, quality.BLANK_KEY_COUNTS_SQL),
    "null_fare_counts": (quality.null_fare_counts, quality.NULL_FARE_COUNTS_SQL),
    "negative_fare_counts": (quality.negative_fare_counts, quality.NEGATIVE_FARE_COUNTS_SQL),
    "inconsistent_total_count": (quality.inconsistent_total_count, quality.INCONSISTENT_TOTAL_COUNT_SQL),
    "describe_fares": (quality.describe_fares, quality.DESCRIBE_FARES_SQL),
    "duplicate_booking_count": (quality.duplicate_booking_count, quality.DUPLICATE_BOOKING_COUNT_SQL),
    "duplicate_groups": (quality.duplicate_groups, quality.DUPLICATE_GROUPS_SQL),
    "top_airlines": (quality.top_airlines, quality.TOP_AIRLINES_SQL),
    "top_routes": (quality.top_routes, quality.TOP_ROUTES_SQL),
    "screen_staged_fares": (quality.screen_staged_fares, quality.SCREEN_STAGED_FARES_SQL),
    "relabel_fact_seasons": (maintenance.relabel_fact_seasons, maintenance.RELABEL_FACT_SEASONS_SQL),
    "standardize_key_names": (maintenance.standardize_key_names, maintenance.STANDARDIZE_KEY_NAMES_SQL),
    "quality_by_file": (quality.quality_by_file, quality.QUALITY_BY_FILE_SQL),
    "quality_by_supplier": (quality.quality_by_supplier, quality.QUALITY_BY_SUPPLIER_SQL),
    "quality_daily_trend": (quality.quality_daily_trend, quality.QUALITY_DAILY_TREND_SQL),
    "filter_valid_bookings": (facts.filter_valid_bookings, facts.FILTER_VALID_BOOKINGS_SQL),
    "classify_season": (facts.classify_season, facts.CLASSIFY_SEASON_SQL),
    "season_date_fallback": (facts.season_date_fallback, facts.SEASON_DATE_FALLBACK_SQL),
    "flag_peak_season": (facts.flag_peak_season, facts.FLAG_PEAK_SEASON_SQL),
    "flag_peak_with_off_peak": (facts.flag_peak_with_off_peak, facts.FLAG_PEAK_WITH_OFF_PEAK_SQL),
    "build_fact_from_staging": (facts.build_fact_from_staging, facts.BUILD_FACT_FROM_STAGING_SQL),
    "append_fact_twice": (facts.append_fact_twice, facts.APPEND_FACT_TWICE_SQL),
    "fact_load_history": (facts.fact_load_history, facts.FACT_LOAD_HISTORY_SQL),
    "dedupe_fact_reloads": (facts.dedupe_fact_reloads, facts.DEDUPE_FACT_RELOADS_SQL),
    "kpi_from_deduplicated_fact": (facts.kpi_from_deduplicated_fact, facts.KPI_FROM_DEDUPLICATED_FACT_SQL),
    "kpi_avg_fare_by_airline": (kpis.kpi_avg_fare_by_airline, kpis.KPI_AVG_FARE_BY_AIRLINE_SQL),
    "kpi_seasonal_variation": (kpis.kpi_seasonal_variation, kpis.KPI_SEASONAL_VARIATION_SQL),
    "kpi_popular_routes": (kpis.kpi_popular_routes, kpis.KPI_POPULAR_ROUTES_SQL),
    "peak_fare_variation": (kpis.peak_fare_variation, kpis.PEAK_FARE_VARIATION_SQL),
    "route_rank": (kpis.route_rank, kpis.ROUTE_RANK_SQL),
    "stamp_kpi_tables": (kpis.stamp_kpi_tables, kpis.STAMP_KPI_TABLES_SQL),
    "airline_season_fare_matrix": (kpis.airline_season_fare_matrix, kpis.AIRLINE_SEASON_FARE_MATRIX_SQL),
    "monthly_route_volume": (kpis.monthly_route_volume, kpis.MONTHLY_ROUTE_VOLUME_SQL),
    "fare_by_booking_lead_time": (kpis.fare_by_booking_lead_time, kpis.FARE_BY_BOOKING_LEAD_TIME_SQL),
    "fare_by_class_and_stops": (kpis.fare_by_class_and_stops, kpis.FARE_BY_CLASS_AND_STOPS_SQL),
    "fare_percentiles_by_airline": (kpis.fare_percentiles_by_airline, kpis.FARE_PERCENTILES_BY_AIRLINE_SQL),
    "airline_price_index": (kpis.airline_price_index, kpis.AIRLINE_PRICE_INDEX_SQL),
    "restage_with_sender_dates": (restaging.restage_with_sender_dates, restaging.RESTAGE_WITH_SENDER_DATES_SQL),
    "complete_cases": (model.complete_cases, model.COMPLETE_CASES_SQL),
    "one_hot_encode_keys": (model.one_hot_encode_keys, model.ONE_HOT_ENCODE_KEYS_SQL),
    "hash_train_test_split": (model.hash_train_test_split, model.HASH_TRAIN_TEST_SPLIT_SQL),
    "holdout_mae_fixed_predictor": (model.holdout_mae_fixed_predictor, model.HOLDOUT_MAE_FIXED_PREDICTOR_SQL),
    "mean_predictor_mae": (model.mean_predictor_mae, model.MEAN_PREDICTOR_MAE_SQL),
    "ingest_new_files_only": (incremental.ingest_new_files_only, incremental.INGEST_NEW_FILES_ONLY_SQL),
    "incremental_kpi_merge": (incremental.incremental_kpi_merge, kpis.KPI_AVG_FARE_BY_AIRLINE_SQL),
    "stream_quality_counters": (streams.stream_quality_counters, quality.STREAM_QUALITY_COUNTERS_SQL),
    "stream_daily_landing_volume": (streams.stream_daily_landing_volume, streams.DAILY_LANDING_VOLUME_SQL),
    "stream_late_record_split": (streams.stream_late_record_split, streams.LATE_RECORD_SPLIT_SQL),
    "stream_dedupe_lines": (streams.stream_dedupe_lines, streams.DEDUPE_LINES_SQL),
    "stream_airline_kpi": (streams.stream_airline_kpi, kpis.KPI_AVG_FARE_BY_AIRLINE_SQL),
    "stream_route_kpi": (streams.stream_route_kpi, kpis.KPI_POPULAR_ROUTES_SQL),
}
TABLES = ("landing_files", "fare_records", "fare_staging", "fare_facts")


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    return [f"{root}/{name}" for name in ("sf0.001", "odd") if os.path.isdir(f"{root}/{name}")]


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder(request):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{request.param}/{t}.parquet')")
    yield request.param, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_reference_sql(spark, folder, name):
    data_dir, con = folder
    plan, sql = PAIRS[name]
    got = _bag(plan(spark, data_dir).collect())
    want = _bag(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
