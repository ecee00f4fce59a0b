"""Staging again with what the lines themselves tell about their senders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import TIME_COLUMNS
from faresight.operators.cleaning import clean_fare_lines
from faresight.operators.date_order import parse_in_order, sender_orders, with_date_order, with_sender
from faresight.operators.enrich import with_season
from faresight.operators.joins import stored_side
from faresight.operators.parallelism import spread
from faresight.plans import REPORT_AS_OF
from faresight.plans import sql as Q
from faresight.plans.cleaning import STAGED_LINE_COLUMNS
from faresight.runtime import work_dir
from faresight.sources.sinks import overwrite_table
from faresight.sources.tables import FARE_RECORDS, LANDING_FILES, read_table


def stage_with_sender_dates(records: DataFrame, files: DataFrame, staging_path: str, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Clean raw lines into the staging table, reading slash dates in the order of their sender.

    One pass over the time columns finds each sender's order, a second cleans
    and writes the lines. The staging table has the columns that any ingest
    gives it. Returns every staged line's ``date_order``, times and season.
    """
    spark = records.sparkSession
    raw = spread(records)
    orders = stored_side(sender_orders(with_sender(raw.select("file_id", *TIME_COLUMNS), files)))
    ordered = with_date_order(with_sender(raw, files), orders)
    timed = ordered.withColumns({c: parse_in_order(F.col(c), F.col("date_order")) for c in TIME_COLUMNS})
    overwrite_table(clean_fare_lines(timed.drop("date_order"), as_of).select(*STAGED_LINE_COLUMNS), staging_path)
    staged = spark.read.parquet(staging_path).select("file_id", "line_no", *TIME_COLUMNS)
    departure, arrival = TIME_COLUMNS
    return with_season(with_date_order(with_sender(staged, files), orders), departure).select(
        "file_id", "line_no", "date_order", F.col(departure).alias("departure"), F.col(arrival).alias("arrival"), "season")


def restage_with_sender_dates(spark: SparkSession, data_dir: str, staging_path: str | None = None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Stage all landed lines so that bookings of every sender get their true season."""
    return stage_with_sender_dates(read_table(spark, data_dir, FARE_RECORDS), read_table(spark, data_dir, LANDING_FILES),
                                   staging_path or work_dir(spark, "fare_staging"), as_of)


def _lead_sql(c: str) -> str:
    return f"(({Q.slash_ts(c, True)}) IS NOT NULL)::INT - (({Q.slash_ts(c, False)}) IS NOT NULL)::INT"


def _ordered_sql(c: str) -> str:
    return f"coalesce({Q.iso_ts(c)}, CASE WHEN date_order = 'day_first' THEN {Q.slash_ts(c, True)} ELSE {Q.slash_ts(c, False)} END)"


RESTAGE_WITH_SENDER_DATES_SQL = f"""
WITH lines AS (
    SELECT r.file_id, line_no, departure_date_and_time, arrival_date_and_time, supplier FROM fare_records r LEFT JOIN landing_files f ON r.file_id = f.file_id),
orders AS (
    SELECT supplier, CASE WHEN sum({_lead_sql('departure_date_and_time')} + {_lead_sql('arrival_date_and_time')}) < 0
        THEN 'month_first' ELSE 'day_first' END AS date_order FROM lines GROUP BY supplier),
timed AS (
    SELECT file_id, line_no, date_order, {_ordered_sql('departure_date_and_time')} AS departure, {_ordered_sql('arrival_date_and_time')} AS arrival
    FROM lines JOIN orders ON lines.supplier IS NOT DISTINCT FROM orders.supplier)
SELECT *, {Q.season('departure')} AS season FROM timed
"""
