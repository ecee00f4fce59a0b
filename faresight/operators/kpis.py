"""KPI aggregations over the fact table.

All are grouped aggregations with partial (map-side) aggregation, so a hot
airline or route costs one partial row per input partition, never a
skewed task. Null group keys are left out, means skip null measures, and
every row counts (repeated loads included) unless the caller deduplicates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.functions.money import nan_to_null
from faresight.operators.quality import quantile_table
from faresight.runtime import as_of_text

# Relative standard deviation of the approximate distinct count (~1%).
DISTINCT_RSD = 0.01
# Accuracy of approximate percentiles: rank error about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10000


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _mean(c: str) -> Column:
    return F.avg(nan_to_null(F.col(c)))


def grouped(df: DataFrame, keys: Sequence[str]):
    """Group by ``keys`` after dropping rows with a null key."""
    return df.where(_keys_present(keys)).groupBy(*keys)


def airline_kpi(facts: DataFrame) -> DataFrame:
    """Per airline: ``avg_base_fare``, ``avg_total_fare``, ``booking_count``."""
    return grouped(facts, ["airline"]).agg(
        _mean("base_fare").alias("avg_base_fare"),
        _mean("total_fare").alias("avg_total_fare"),
        F.count(F.lit(1)).alias("booking_count"),
    )


def season_kpi(facts: DataFrame) -> DataFrame:
    """Per stored (season, is_peak_season): ``avg_fare`` (mean total) and ``booking_count``."""
    return grouped(facts, ["season", "is_peak_season"]).agg(
        _mean("total_fare").alias("avg_fare"), F.count(F.lit(1)).alias("booking_count")
    )


def route_kpi(facts: DataFrame) -> DataFrame:
    """Per directed (source, destination): ``booking_count`` and ``avg_fare``; every route, unranked."""
    return grouped(facts, ["source", "destination"]).agg(
        F.count(F.lit(1)).alias("booking_count"), _mean("total_fare").alias("avg_fare")
    )


def peak_fare_variation(facts: DataFrame) -> DataFrame:
    """One row: mean total fare for peak and non-peak rows and their difference in percent.

    ``variation_pct`` = (peak - non_peak) / non_peak * 100, null when a mean is
    null or the non-peak mean is 0.
    """
    total = nan_to_null(F.col("total_fare"))
    peak = F.col("is_peak_season")
    agg = facts.agg(
        F.avg(F.when(peak, total)).alias("peak_avg_fare"),
        F.avg(F.when(~peak, total)).alias("non_peak_avg_fare"),
    )
    diff = F.col("peak_avg_fare") - F.col("non_peak_avg_fare")
    pct = F.when(F.col("non_peak_avg_fare") != 0, diff / F.col("non_peak_avg_fare") * 100.0)
    return agg.withColumn("variation_pct", pct)


def rank_routes(routes: DataFrame) -> DataFrame:
    """Add ``route_rank`` = 1 + routes with a strictly larger ``booking_count``.

    Ties share a rank and the next rank skips. Only the distinct booking
    counts are put in one order, then joined back; n bookings have fewer than
    sqrt(2n) of them, however many routes there are.
    """
    larger = Window.orderBy(F.col("booking_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = routes.groupBy("booking_count").agg(F.count(F.lit(1)).alias("_routes")).select(
        "booking_count", (F.coalesce(F.sum("_routes").over(larger), F.lit(0)) + 1).cast("int").alias("route_rank"))
    return routes.join(ranks, "booking_count").select(*routes.columns, "route_rank")


def stamp_kpis(airline: DataFrame, routes: DataFrame, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Airline and route KPI rows stacked with one ``calculated_at`` for all rows."""
    stamp = F.lit(as_of_text(as_of)).cast("timestamp_ntz")
    null_s = F.lit(None).cast("string")
    null_d = F.lit(None).cast("double")
    a = airline.select(
        F.lit("airline").alias("kpi"), "airline", null_s.alias("source"), null_s.alias("destination"),
        "avg_base_fare", "avg_total_fare", "booking_count",
    )
    r = routes.select(
        F.lit("route").alias("kpi"), null_s.alias("airline"), "source", "destination",
        null_d.alias("avg_base_fare"), F.col("avg_fare").alias("avg_total_fare"), "booking_count",
    )
    return a.unionByName(r).withColumn("calculated_at", stamp)


def airline_season_matrix(facts: DataFrame) -> DataFrame:
    """Per (airline, season): ``booking_count``, ``avg_total_fare`` and ``share`` of the airline's rows."""
    cells = grouped(facts, ["airline", "season"]).agg(
        F.count(F.lit(1)).alias("booking_count"), _mean("total_fare").alias("avg_total_fare")
    )
    # One row per (airline, season) cell: the per-airline window is small.
    per_airline = F.sum("booking_count").over(Window.partitionBy("airline"))
    return cells.withColumn("share", F.col("booking_count") / per_airline)


def monthly_route_volume(facts: DataFrame, date_col: str = "departure_date_and_time") -> DataFrame:
    """Per (source, destination, month of departure): ``booking_count`` and ``avg_fare``."""
    dated = facts.where(F.col(date_col).isNotNull()).withColumn(
        "month", F.trunc(F.to_date(F.col(date_col)), "month")
    )
    return grouped(dated, ["source", "destination", "month"]).agg(
        F.count(F.lit(1)).alias("booking_count"), _mean("total_fare").alias("avg_fare")
    )


def route_median_approx(facts: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per route: exact ``booking_count`` and an approximate ``median_fare`` (a value present)."""
    return grouped(facts, ["source", "destination"]).agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.percentile_approx(nan_to_null(F.col("total_fare")), 0.5, accuracy).alias("median_fare"),
    )


def distinct_routes_per_airline_approx(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per airline: exact ``booking_count`` and a HyperLogLog++ estimate of distinct routes."""
    route = F.struct(F.col("source"), F.col("destination"))
    return grouped(facts, ["airline"]).agg(
        F.count(F.lit(1)).alias("booking_count"),
        F.approx_count_distinct(route, rsd).cast("bigint").alias("distinct_routes"),
    )


# Lower bounds, in days before departure, of the booking lead-time bands.
LEAD_TIME_BOUNDS = (0, 8, 15, 31, 61, 121)


def lead_time_kpi(facts: DataFrame, bounds: Sequence[int] = LEAD_TIME_BOUNDS) -> DataFrame:
    """Per booking lead-time band: ``booking_count``, mean total and base fare.

    Bands run from each bound to the next ('0-7', ..., '121+'); values below
    the first bound form '<0'; rows without days before departure are left out.
    """
    days = F.col("days_before_departure")
    band = F.when(days < bounds[0], F.lit(f"<{bounds[0]}"))
    low = F.when(days < bounds[0], F.lit(None).cast("int"))
    for lo, hi in zip(bounds, bounds[1:]):
        band = band.when(days < hi, F.lit(f"{lo}-{hi - 1}"))
        low = low.when(days < hi, F.lit(lo))
    band = band.otherwise(F.lit(f"{bounds[-1]}+"))
    low = low.otherwise(F.lit(bounds[-1]))
    banded = facts.where(days.isNotNull()).withColumns({"lead_time_band": band, "min_days": low.cast("int")})
    return banded.groupBy("lead_time_band", "min_days").agg(
        F.count(F.lit(1)).alias("booking_count"),
        _mean("total_fare").alias("avg_total_fare"),
        _mean("base_fare").alias("avg_base_fare"),
    )


def class_and_stops_kpi(facts: DataFrame) -> DataFrame:
    """Per (travel_class, stopovers): ``booking_count``, mean total and base fare and mean flight hours."""
    return grouped(facts, ["travel_class", "stopovers"]).agg(
        F.count(F.lit(1)).alias("booking_count"),
        _mean("total_fare").alias("avg_total_fare"),
        _mean("base_fare").alias("avg_base_fare"),
        _mean("duration").alias("avg_duration"),
    )


FARE_PERCENTILES = (0.1, 0.5, 0.9)


def airline_fare_percentiles(facts: DataFrame, probs: Sequence[float] = FARE_PERCENTILES) -> DataFrame:
    """Per airline: ``booking_count`` and exact total-fare percentiles (``p10``, ``p50``, ``p90``).

    Percentiles interpolate linearly between order statistics and come from
    counts per distinct fare (see :func:`faresight.operators.quality.quantile_table`).
    """
    keyed = facts.where(F.col("airline").isNotNull())
    quantiles = quantile_table(keyed, ["airline"], "total_fare", probs)
    named = [F.col("quantiles")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(probs)]
    counts = keyed.groupBy("airline").agg(F.count(F.lit(1)).alias("booking_count"))
    return counts.join(quantiles, "airline", "left").select("airline", "booking_count", *named)


def airline_price_index(facts: DataFrame) -> DataFrame:
    """Per airline: what its bookings cost, next to what the same trips cost on average.

    A trip type is a route and cabin, and its usual fare the mean over all its
    bookings, whatever the airline. ``expected_fare`` is the mean usual fare of
    the airline's own bookings, so ``price_index`` = 100 * ``avg_total_fare`` /
    ``expected_fare`` is above 100 for an airline that is dear for the trips it
    sells. Rows without a cabin or with a NaN fare are left out. Facts are first
    summed per airline and trip type; a window then holds one trip type's airlines.
    """
    trip = ("source", "destination", "travel_class")
    sold = facts.where(F.col("travel_class").isNotNull() & F.col("total_fare").isNotNull() & ~F.isnan("total_fare"))
    cells = sold.groupBy("airline", *trip).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_fare").alias("fares"))
    every = Window.partitionBy(*trip)
    usual = F.sum("fares").over(every) / F.sum("rows").over(every)
    sums = cells.withColumn("expected", F.col("rows") * usual).groupBy("airline").agg(
        F.sum("rows").alias("bookings"), F.sum("fares").alias("fares"), F.sum("expected").alias("expected"))
    return sums.select(
        "airline", "bookings", (F.col("fares") / F.col("bookings")).alias("avg_total_fare"),
        (F.col("expected") / F.col("bookings")).alias("expected_fare"),
        F.try_divide(100 * F.col("fares"), F.col("expected")).alias("price_index"))
