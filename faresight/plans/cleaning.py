"""Plans over raw landed lines (``fare_records``): the cleaning steps one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.times import ISO_THEN_SLASHES, parse_timestamp
from faresight.operators import FARE_COLUMNS, KEY_COLUMNS, TIME_COLUMNS
from faresight.operators import cleaning as C
from faresight.operators.enrich import valid_booking
from faresight.operators.parallelism import spread
from faresight.plans import REPORT_AS_OF
from faresight.plans import sql as Q
from faresight.sources.tables import FARE_RECORDS, FARE_STAGING, read_table

# Columns of a cleaned staging row, in order.
STAGED_LINE_COLUMNS = (
    "file_id", "line_no", "received_at", *KEY_COLUMNS, *TIME_COLUMNS, "duration", "stopovers",
    "travel_class", "booking_source", "booking_date", "days_before_departure", *FARE_COLUMNS, "created_at",
)


def cleaned_lines(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """All landed lines through the ingest cleaning chain; none is dropped."""
    raw = spread(read_table(spark, data_dir, FARE_RECORDS))
    return C.clean_fare_lines(raw, as_of).select(*STAGED_LINE_COLUMNS)


def fill_and_trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed line: missing keys filled with 'Unknown', present ones stripped."""
    raw = read_table(spark, data_dir, FARE_RECORDS).select("file_id", "line_no", *KEY_COLUMNS)
    return C.fill_and_trim_keys(raw)


FILL_AND_TRIM_KEYS_SQL = (
    f"SELECT file_id, line_no, {Q.fill_key('airline')} AS airline, {Q.fill_key('source')} AS source, "
    f"{Q.fill_key('destination')} AS destination FROM fare_records"
)


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed line: the three fares parsed by the scrub-and-parse rule, no repair."""
    raw = read_table(spark, data_dir, FARE_RECORDS).select("file_id", "line_no", *FARE_COLUMNS)
    return C.parse_money_fields(raw)


PARSE_MONEY_FIELDS_SQL = (
    f"SELECT file_id, line_no, {Q.money('base_fare')} AS base_fare, "
    f"{Q.money('tax_and_surcharge')} AS tax_and_surcharge, {Q.money('total_fare')} AS total_fare FROM fare_records"
)


def repair_total_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged booking: stored fares and the total repaired where null, NaN or 0."""
    staged = read_table(spark, data_dir, FARE_STAGING).select(*FARE_COLUMNS)
    return C.repair_total(staged, into="repaired_total")


REPAIR_TOTAL_FARE_SQL = (
    "SELECT base_fare, tax_and_surcharge, total_fare, "
    f"{Q.repaired_total('base_fare', 'tax_and_surcharge', 'total_fare')} AS repaired_total FROM fare_staging"
)


def parse_departure_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed line: departure and arrival parsed from ISO text; anything else null."""
    raw = read_table(spark, data_dir, FARE_RECORDS)
    return raw.select(
        "file_id", "line_no",
        parse_timestamp(F.col("departure_date_and_time")).alias("departure"),
        parse_timestamp(F.col("arrival_date_and_time")).alias("arrival"),
    )


PARSE_DEPARTURE_TIMES_SQL = (
    f"SELECT file_id, line_no, {Q.iso_ts('departure_date_and_time')} AS departure, "
    f"{Q.iso_ts('arrival_date_and_time')} AS arrival FROM fare_records"
)


def parse_times_multi_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`parse_departure_times`, then 'DD/MM/YYYY HH:MM', then 'MM/DD/YYYY HH:MM'."""
    raw = read_table(spark, data_dir, FARE_RECORDS)
    return raw.select(
        "file_id", "line_no",
        parse_timestamp(F.col("departure_date_and_time"), ISO_THEN_SLASHES).alias("departure"),
        parse_timestamp(F.col("arrival_date_and_time"), ISO_THEN_SLASHES).alias("arrival"),
    )


def _multi(c: str) -> str:
    return f"coalesce({Q.iso_ts(c)}, {Q.slash_ts(c, True)}, {Q.slash_ts(c, False)})"


PARSE_TIMES_MULTI_FORMAT_SQL = (
    f"SELECT file_id, line_no, {_multi('departure_date_and_time')} AS departure, "
    f"{_multi('arrival_date_and_time')} AS arrival FROM fare_records"
)


def drop_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed lines without the ones missing all three keys, before any filling."""
    raw = read_table(spark, data_dir, FARE_RECORDS).select("file_id", "line_no", *KEY_COLUMNS)
    return C.drop_keyless(raw)


DROP_KEYLESS_RECORDS_SQL = (
    "SELECT file_id, line_no, airline, source, destination FROM fare_records "
    f"WHERE NOT ({Q.missing('airline')} AND {Q.missing('source')} AND {Q.missing('destination')})"
)


def scan_raw_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with missing-value tokens as null in every text column.

    Departure and arrival are then read as ISO timestamps and fares as plain
    numbers (text that is not a number gives null), the types a reader with
    type detection gives these columns.
    """
    raw = C.null_tokens(read_table(spark, data_dir, FARE_RECORDS))
    plain_number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return raw.withColumns(
        {**{c: parse_timestamp(F.col(c)) for c in TIME_COLUMNS},
         **{c: F.when(F.col(c).rlike(plain_number), F.col(c).try_cast("double")) for c in FARE_COLUMNS}}
    )


def audit_stamp_rows(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Staged bookings stamped with one processing time for the whole job."""
    staged = read_table(spark, data_dir, FARE_STAGING).select(*KEY_COLUMNS, "base_fare", "total_fare")
    return C.audit_stamp(staged, "processed_at", as_of)


AUDIT_STAMP_ROWS_SQL = (
    "SELECT airline, source, destination, base_fare, total_fare, "
    f"TIMESTAMP '{REPORT_AS_OF}' AS processed_at FROM fare_staging"
)


def preview_first_rows(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The first five cleaned lines by file, line number and arrival time.

    Cleaning drops no landed line, so the five are chosen first and only they are cleaned.
    """
    cols = ["file_id", "line_no", "received_at", *KEY_COLUMNS, *FARE_COLUMNS, "departure_date_and_time"]
    first = C.preview(read_table(spark, data_dir, FARE_RECORDS), ["file_id", "line_no", "received_at"])
    return C.clean_fare_lines(first, as_of).select(*cols)


def cleaned_lines_sql(as_of: str = REPORT_AS_OF) -> str:
    """DuckDB text of the ingest cleaning chain over ``fare_records``."""
    b, x, t = (Q.money(c) for c in FARE_COLUMNS)
    return (
        "SELECT file_id, line_no, received_at, "
        f"{Q.fill_key('airline')} AS airline, {Q.fill_key('source')} AS source, "
        f"{Q.fill_key('destination')} AS destination, "
        f"{Q.iso_ts('departure_date_and_time')} AS departure_date_and_time, "
        f"{Q.iso_ts('arrival_date_and_time')} AS arrival_date_and_time, duration, stopovers, travel_class, "
        "booking_source, booking_date, days_before_departure, "
        f"{b} AS base_fare, {x} AS tax_and_surcharge, "
        f"CASE WHEN {t} IS NULL OR {t} = 0 THEN {b} + {x} ELSE {t} END AS total_fare, "
        f"TIMESTAMP '{as_of}' AS created_at FROM fare_records"
    )


INGEST_RAW_TO_STAGING_SQL = cleaned_lines_sql()

PREVIEW_FIRST_ROWS_SQL = (
    "SELECT file_id, line_no, received_at, airline, source, destination, base_fare, tax_and_surcharge, "
    f"total_fare, departure_date_and_time FROM ({INGEST_RAW_TO_STAGING_SQL}) "
    "ORDER BY file_id, line_no, received_at LIMIT 5"
)


def stage_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, out and removed for the ingest stage and the fact-building stage.

    Each stage is one pass: rows counted alongside the rows its filter keeps
    (keys filled first, so ingest never removes a row).
    """
    raw = C.fill_and_trim_keys(read_table(spark, data_dir, FARE_RECORDS).select(*KEY_COLUMNS))
    ingest = raw.agg(F.lit("ingest").alias("stage"), F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(C.has_any_key(KEY_COLUMNS, tokens=False)).alias("rows_out"))
    staged = read_table(spark, data_dir, FARE_STAGING)
    fact = staged.agg(F.lit("fact").alias("stage"), F.count(F.lit(1)).alias("rows_in"),
                      F.count_if(valid_booking()).alias("rows_out"))
    return ingest.unionByName(fact).withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))


STAGE_ROW_ACCOUNTING_SQL = (
    "SELECT 'ingest' AS stage, count(*) AS rows_in, count(*) AS rows_out, 0::BIGINT AS rows_removed "
    "FROM fare_records UNION ALL "
    "SELECT 'fact', count(*), count_if(airline IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL "
    "AND base_fare >= 0 AND NOT isnan(base_fare) AND total_fare >= 0 AND NOT isnan(total_fare))::BIGINT, "
    "count(*) - count_if(airline IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL "
    "AND base_fare >= 0 AND NOT isnan(base_fare) AND total_fare >= 0 AND NOT isnan(total_fare))::BIGINT "
    "FROM fare_staging"
)
