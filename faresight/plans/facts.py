"""Plans that build, label and maintain the fact table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.season import NON_PEAK, NON_PEAK_WITH_OFF_PEAK, is_peak
from faresight.operators import facts as FT
from faresight.operators.enrich import SEASON_DATE_CANDIDATES, build_fact, filter_valid, season_date, with_season
from faresight.operators.kpis import airline_kpi
from faresight.plans import REPORT_AS_OF
from faresight.plans import sql as Q
from faresight.runtime import work_dir
from faresight.sources.sinks import append_table
from faresight.sources.tables import FARE_FACTS, FARE_STAGING, read_table

LOG = logging.getLogger(__name__)

STAGING_COLUMNS = (
    "airline", "source", "destination", "departure_date_and_time", "arrival_date_and_time", "duration",
    "stopovers", "travel_class", "booking_source", "booking_date", "days_before_departure",
    "base_fare", "tax_and_surcharge", "total_fare", "created_at",
)
_VALID = (
    "airline IS NOT NULL AND source IS NOT NULL AND destination IS NOT NULL AND base_fare >= 0 "
    "AND NOT isnan(base_fare) AND total_fare >= 0 AND NOT isnan(total_fare)"
)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FARE_FACTS)


def filter_valid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged bookings fit for the fact table."""
    return filter_valid(read_table(spark, data_dir, FARE_STAGING).select(*STAGING_COLUMNS))


FILTER_VALID_BOOKINGS_SQL = f"SELECT {', '.join(STAGING_COLUMNS)} FROM fare_staging WHERE {_VALID}"


def classify_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged booking's departure with its travel season."""
    staged = read_table(spark, data_dir, FARE_STAGING).select("departure_date_and_time")
    return with_season(staged, "departure_date_and_time")


CLASSIFY_SEASON_SQL = (
    f"SELECT departure_date_and_time, {Q.season('departure_date_and_time')} AS season FROM fare_staging"
)


def season_date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season from the first candidate date column the staging table has."""
    staged = read_table(spark, data_dir, FARE_STAGING)
    dated = season_date(staged, SEASON_DATE_CANDIDATES)
    return with_season(dated, "season_date").select("season_date", "season")


SEASON_DATE_FALLBACK_SQL = (
    f"SELECT departure_date_and_time AS season_date, {Q.season('departure_date_and_time')} AS season FROM fare_staging"
)


def flag_peak_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak flag per distinct season label of the fact table (stored flag ignored)."""
    seasons = _facts(spark, data_dir).select("season").where(F.col("season").isNotNull()).distinct()
    return seasons.withColumn("is_peak", is_peak(F.col("season"), NON_PEAK))


FLAG_PEAK_SEASON_SQL = (
    "SELECT DISTINCT season, season NOT IN ('Regular', 'Unknown') AS is_peak FROM fare_facts WHERE season IS NOT NULL"
)


def flag_peak_with_off_peak(spark: SparkSession, data_dir: str, non_peak=NON_PEAK_WITH_OFF_PEAK) -> DataFrame:
    """Peak flag per season label with Off-Peak also non-peak, and rows whose stored flag disagrees."""
    facts = _facts(spark, data_dir).where(F.col("season").isNotNull())
    flag = is_peak(F.col("season"), non_peak)
    counts = facts.groupBy("season").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~F.col("is_peak_season").eqNullSafe(flag)).alias("mismatched"),
    )
    return counts.select("season", is_peak(F.col("season"), non_peak).alias("is_peak"), "row_count", "mismatched")


FLAG_PEAK_WITH_OFF_PEAK_SQL = (
    "SELECT season, season NOT IN ('Regular', 'Unknown', 'Off-Peak') AS is_peak, count(*) AS row_count, "
    "count_if(is_peak_season IS DISTINCT FROM (season NOT IN ('Regular', 'Unknown', 'Off-Peak')))::BIGINT AS mismatched "
    "FROM fare_facts WHERE season IS NOT NULL GROUP BY season"
)


def build_fact_from_staging(spark: SparkSession, data_dir: str, fact_path: str | None = None,
                            as_of: str = REPORT_AS_OF) -> DataFrame:
    """Append the staged bookings' fact rows to a fact table (created if absent) and read them back.

    The number of rows appended is logged.
    """
    target = fact_path or work_dir(spark, "fare_facts")
    staged = read_table(spark, data_dir, FARE_STAGING).select(*STAGING_COLUMNS)
    LOG.info("facts: %d rows appended to %s", append_table(build_fact(staged, as_of), target), target)
    return spark.read.parquet(target)


BUILD_FACT_FROM_STAGING_SQL = (
    f"SELECT {', '.join(STAGING_COLUMNS)}, {Q.season('departure_date_and_time')} AS season, "
    f"{Q.season('departure_date_and_time')} NOT IN ('Regular', 'Unknown') AS is_peak_season, "
    f"TIMESTAMP '{REPORT_AS_OF}' AS processed_at FROM fare_staging WHERE {_VALID}"
)


def append_fact_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the same staging twice to an empty fact table: counts double, means stay."""
    target = work_dir(spark, "fare_facts_twice")
    staged = read_table(spark, data_dir, FARE_STAGING).select(*STAGING_COLUMNS)
    for _ in range(2):
        append_table(build_fact(staged, REPORT_AS_OF), target)
    return airline_kpi(spark.read.parquet(target))


APPEND_FACT_TWICE_SQL = (
    "SELECT airline, avg(base_fare) AS avg_base_fare, avg(total_fare) AS avg_total_fare, 2 * count(*) AS booking_count "
    f"FROM fare_staging WHERE {_VALID} GROUP BY airline"
)


def fact_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: how many loads appended it, its rows, its first load's rows, its last load time."""
    return FT.load_history(_facts(spark, data_dir))


FACT_LOAD_HISTORY_SQL = (
    "SELECT batch_id, count(*) AS loads, sum(n)::BIGINT AS total_rows, arg_min(n, processed_at)::BIGINT AS first_load_rows, "
    "max(processed_at) AS last_load_at FROM (SELECT batch_id, processed_at, count(*) AS n FROM fare_facts "
    "GROUP BY batch_id, processed_at) GROUP BY batch_id"
)


def dedupe_fact_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of each batch's latest load only."""
    return FT.dedupe_reloads(_facts(spark, data_dir))


DEDUPE_FACT_RELOADS_SQL = (
    "SELECT f.* FROM fare_facts f JOIN (SELECT batch_id, max(processed_at) AS processed_at FROM fare_facts "
    "GROUP BY batch_id) m USING (batch_id, processed_at)"
)


def kpi_from_deduplicated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline KPI over the fact rows of each batch's latest load."""
    return airline_kpi(FT.dedupe_reloads(_facts(spark, data_dir)))


KPI_FROM_DEDUPLICATED_FACT_SQL = (
    "SELECT airline, avg(base_fare) AS avg_base_fare, avg(total_fare) AS avg_total_fare, count(*) AS booking_count "
    f"FROM ({DEDUPE_FACT_RELOADS_SQL}) WHERE airline IS NOT NULL GROUP BY airline"
)
