"""KPI plans over the whole accumulated fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faresight.operators import kpis as K
from faresight.plans import REPORT_AS_OF
from faresight.runtime import work_dir
from faresight.sources.sinks import overwrite_table
from faresight.sources.tables import FARE_FACTS, read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FARE_FACTS)


def _stored(kpi: DataFrame, name: str, kpi_dir: str | None) -> DataFrame:
    """Overwrite the KPI table ``name`` in ``kpi_dir`` (by default a new folder) and read it back."""
    spark = kpi.sparkSession
    path = f"{(kpi_dir or work_dir(spark, 'kpis')).rstrip('/')}/{name}"
    overwrite_table(kpi, path)
    return spark.read.schema(kpi.schema).parquet(path)


def kpi_avg_fare_by_airline(spark: SparkSession, data_dir: str, kpi_dir: str | None = None) -> DataFrame:
    """Mean base fare, mean total fare and bookings per airline, written as a table."""
    return _stored(K.airline_kpi(_facts(spark, data_dir)), "kpi_avg_fare_by_airline", kpi_dir)


KPI_AVG_FARE_BY_AIRLINE_SQL = (
    "SELECT airline, avg(CASE WHEN NOT isnan(base_fare) THEN base_fare END) AS avg_base_fare, "
    "avg(CASE WHEN NOT isnan(total_fare) THEN total_fare END) AS avg_total_fare, count(*) AS booking_count "
    "FROM fare_facts WHERE airline IS NOT NULL GROUP BY airline"
)


def kpi_seasonal_variation(spark: SparkSession, data_dir: str, kpi_dir: str | None = None) -> DataFrame:
    """Mean total fare and bookings per stored season and peak flag, written as a table."""
    return _stored(K.season_kpi(_facts(spark, data_dir)), "kpi_seasonal_variation", kpi_dir)


KPI_SEASONAL_VARIATION_SQL = (
    "SELECT season, is_peak_season, avg(CASE WHEN NOT isnan(total_fare) THEN total_fare END) AS avg_fare, "
    "count(*) AS booking_count FROM fare_facts WHERE season IS NOT NULL AND is_peak_season IS NOT NULL "
    "GROUP BY season, is_peak_season"
)


def kpi_popular_routes(spark: SparkSession, data_dir: str, kpi_dir: str | None = None) -> DataFrame:
    """Bookings and mean total fare for every directed route, written as a table."""
    return _stored(K.route_kpi(_facts(spark, data_dir)), "kpi_popular_routes", kpi_dir)


KPI_POPULAR_ROUTES_SQL = (
    "SELECT source, destination, count(*) AS booking_count, avg(CASE WHEN NOT isnan(total_fare) THEN total_fare END) "
    "AS avg_fare FROM fare_facts WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY source, destination"
)


def peak_fare_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and non-peak mean total fare and their difference in percent."""
    return K.peak_fare_variation(_facts(spark, data_dir))


PEAK_FARE_VARIATION_SQL = (
    "SELECT peak_avg_fare, non_peak_avg_fare, CASE WHEN non_peak_avg_fare <> 0 THEN "
    "(peak_avg_fare - non_peak_avg_fare) / non_peak_avg_fare * 100 END AS variation_pct FROM "
    "(SELECT avg(total_fare) FILTER (WHERE is_peak_season) AS peak_avg_fare, "
    "avg(total_fare) FILTER (WHERE NOT is_peak_season) AS non_peak_avg_fare FROM fare_facts)"
)


def route_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route KPI with each route's rank by booking count (ties share a rank)."""
    return K.rank_routes(K.route_kpi(_facts(spark, data_dir)))


ROUTE_RANK_SQL = (
    f"SELECT *, (rank() OVER (ORDER BY booking_count DESC))::INT AS route_rank FROM ({KPI_POPULAR_ROUTES_SQL})"
)


def stamp_kpi_tables(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Airline and route KPI rows stacked, each stamped with one calculation time."""
    facts = _facts(spark, data_dir)
    return K.stamp_kpis(K.airline_kpi(facts), K.route_kpi(facts), as_of)


STAMP_KPI_TABLES_SQL = (
    "SELECT 'airline' AS kpi, airline, NULL::VARCHAR AS source, NULL::VARCHAR AS destination, avg_base_fare, "
    f"avg_total_fare, booking_count, TIMESTAMP '{REPORT_AS_OF}' AS calculated_at FROM ({KPI_AVG_FARE_BY_AIRLINE_SQL}) "
    "UNION ALL SELECT 'route', NULL, source, destination, NULL::DOUBLE, avg_fare, booking_count, "
    f"TIMESTAMP '{REPORT_AS_OF}' FROM ({KPI_POPULAR_ROUTES_SQL})"
)


def stack_kpis(airline: DataFrame, season: DataFrame, route: DataFrame) -> DataFrame:
    """The three KPI tables stacked into one frame, ``kpi`` naming each; unused columns null."""
    a = airline.selectExpr(
        "'airline' AS kpi", "airline", "CAST(NULL AS STRING) AS season", "CAST(NULL AS BOOLEAN) AS is_peak_season",
        "CAST(NULL AS STRING) AS source", "CAST(NULL AS STRING) AS destination", "avg_base_fare", "avg_total_fare",
        "CAST(NULL AS DOUBLE) AS avg_fare", "booking_count",
    )
    s = season.selectExpr(
        "'season' AS kpi", "CAST(NULL AS STRING) AS airline", "season", "is_peak_season",
        "CAST(NULL AS STRING) AS source", "CAST(NULL AS STRING) AS destination", "CAST(NULL AS DOUBLE) AS avg_base_fare",
        "CAST(NULL AS DOUBLE) AS avg_total_fare", "avg_fare", "booking_count",
    )
    r = route.selectExpr(
        "'route' AS kpi", "CAST(NULL AS STRING) AS airline", "CAST(NULL AS STRING) AS season",
        "CAST(NULL AS BOOLEAN) AS is_peak_season", "source", "destination", "CAST(NULL AS DOUBLE) AS avg_base_fare",
        "CAST(NULL AS DOUBLE) AS avg_total_fare", "avg_fare", "booking_count",
    )
    return a.unionByName(s).unionByName(r)


REFRESH_KPI_TABLES_SQL = (
    "SELECT 'airline' AS kpi, airline, NULL::VARCHAR AS season, NULL::BOOLEAN AS is_peak_season, NULL::VARCHAR AS source, "
    "NULL::VARCHAR AS destination, avg_base_fare, avg_total_fare, NULL::DOUBLE AS avg_fare, booking_count "
    f"FROM ({KPI_AVG_FARE_BY_AIRLINE_SQL}) UNION ALL "
    "SELECT 'season', NULL, season, is_peak_season, NULL, NULL, NULL, NULL, avg_fare, booking_count "
    f"FROM ({KPI_SEASONAL_VARIATION_SQL}) UNION ALL "
    "SELECT 'route', NULL, NULL, NULL, source, destination, NULL, NULL, avg_fare, booking_count "
    f"FROM ({KPI_POPULAR_ROUTES_SQL})"
)


def airline_season_fare_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, mean total fare and the airline's share for every airline and season."""
    return K.airline_season_matrix(_facts(spark, data_dir))


AIRLINE_SEASON_FARE_MATRIX_SQL = (
    "SELECT airline, season, count(*) AS booking_count, avg(total_fare) AS avg_total_fare, "
    "count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share FROM fare_facts "
    "WHERE airline IS NOT NULL AND season IS NOT NULL GROUP BY airline, season"
)


def monthly_route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and mean total fare per route and departure month."""
    return K.monthly_route_volume(_facts(spark, data_dir))


MONTHLY_ROUTE_VOLUME_SQL = (
    "SELECT source, destination, CAST(date_trunc('month', departure_date_and_time) AS DATE) AS month, "
    "count(*) AS booking_count, avg(total_fare) AS avg_fare FROM fare_facts WHERE departure_date_and_time IS NOT NULL "
    "AND source IS NOT NULL AND destination IS NOT NULL GROUP BY ALL"
)


def route_fare_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact bookings and approximate median total fare per route."""
    return K.route_median_approx(_facts(spark, data_dir))


def distinct_routes_per_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact bookings and approximate distinct routes per airline."""
    return K.distinct_routes_per_airline_approx(_facts(spark, data_dir))


def fare_by_booking_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and mean fares by how many days before departure they were made."""
    return K.lead_time_kpi(_facts(spark, data_dir))


FARE_BY_BOOKING_LEAD_TIME_SQL = (
    "SELECT CASE WHEN d < 0 THEN '<0' WHEN d < 8 THEN '0-7' WHEN d < 15 THEN '8-14' WHEN d < 31 THEN '15-30' "
    "WHEN d < 61 THEN '31-60' WHEN d < 121 THEN '61-120' ELSE '121+' END AS lead_time_band, "
    "(CASE WHEN d < 0 THEN NULL WHEN d < 8 THEN 0 WHEN d < 15 THEN 8 WHEN d < 31 THEN 15 WHEN d < 61 THEN 31 "
    "WHEN d < 121 THEN 61 ELSE 121 END)::INT AS min_days, count(*) AS booking_count, "
    "avg(total_fare) AS avg_total_fare, avg(base_fare) AS avg_base_fare "
    "FROM (SELECT *, days_before_departure AS d FROM fare_facts WHERE days_before_departure IS NOT NULL) GROUP BY 1, 2"
)


def fare_by_class_and_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, mean fares and mean flight hours per cabin class and number of stops."""
    return K.class_and_stops_kpi(_facts(spark, data_dir))


FARE_BY_CLASS_AND_STOPS_SQL = (
    "SELECT travel_class, stopovers, count(*) AS booking_count, avg(total_fare) AS avg_total_fare, "
    "avg(base_fare) AS avg_base_fare, avg(CASE WHEN NOT isnan(duration) THEN duration END) AS avg_duration "
    "FROM fare_facts WHERE travel_class IS NOT NULL AND stopovers IS NOT NULL GROUP BY travel_class, stopovers"
)


def fare_percentiles_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and exact 10th, 50th and 90th percentile total fare per airline."""
    return K.airline_fare_percentiles(_facts(spark, data_dir))


FARE_PERCENTILES_BY_AIRLINE_SQL = (
    "SELECT airline, count(*) AS booking_count, quantile_cont(t, 0.1) AS p10, quantile_cont(t, 0.5) AS p50, "
    "quantile_cont(t, 0.9) AS p90 FROM (SELECT airline, CASE WHEN NOT isnan(total_fare) THEN total_fare END AS t "
    "FROM fare_facts WHERE airline IS NOT NULL) GROUP BY airline"
)


def airline_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which airlines are dear or cheap for the routes and cabins they sell."""
    return K.airline_price_index(_facts(spark, data_dir))


AIRLINE_PRICE_INDEX_SQL = (
    "SELECT airline, count(*) AS bookings, avg(total_fare) AS avg_total_fare, avg(usual) AS expected_fare, "
    "CASE WHEN avg(usual) <> 0 THEN 100 * avg(total_fare) / avg(usual) END AS price_index FROM ("
    "SELECT airline, total_fare, avg(total_fare) OVER (PARTITION BY source, destination, travel_class) AS usual "
    "FROM fare_facts WHERE travel_class IS NOT NULL AND NOT isnan(total_fare)) GROUP BY airline"
)
