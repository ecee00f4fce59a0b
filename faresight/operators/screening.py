"""Screening of fares against the history of their route and cabin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.money import nan_to_null
from faresight.operators.joins import stored_side
from faresight.operators.quality import quantile_table

HISTORY_KEY = ("source", "destination", "travel_class")
# Fares further outside the middle half than this share of its width are unusual.
FENCE = 1.5
ROUNDING = 0.001


def fare_limits(facts: DataFrame, min_history: int = 20) -> DataFrame:
    """Per route and cabin: ``history_rows`` and the limits of usual total fares.

    The limits lie one and a half times the distance between the quartiles
    outside of them, and are null for fewer than ``min_history`` rows.
    """
    low, high = F.col("quantiles")[0], F.col("quantiles")[1]
    enough = F.col("rows") >= min_history
    return quantile_table(facts, HISTORY_KEY, "total_fare", (0.25, 0.75)).select(
        *HISTORY_KEY, F.col("rows").alias("history_rows"), F.when(enough, low - FENCE * (high - low)).alias("low_limit"),
        F.when(enough, high + FENCE * (high - low)).alias("high_limit"))


def screen_fares(bookings: DataFrame, facts: DataFrame, min_history: int = 20) -> DataFrame:
    """Every booking with its history's limits and a ``verdict``: 'low', 'high', 'usual' or 'unjudged'.

    Route and cabin must match exactly; a missing cabin has no history. The
    limits are one row per route and cabin, stored first, so that Spark sends
    them to the bookings while they are small.
    """
    fare = F.col("total_fare")
    judged = bookings.withColumn("total_fare", nan_to_null(fare)).join(stored_side(fare_limits(facts, min_history)), list(HISTORY_KEY), "left")
    verdict = (
        F.when(F.col("low_limit").isNull() | fare.isNull(), "unjudged").when(fare < F.col("low_limit") - ROUNDING, "low")
        .when(fare > F.col("high_limit") + ROUNDING, "high").otherwise("usual")
    )
    return judged.select("airline", *HISTORY_KEY, "total_fare", F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
                         "low_limit", "high_limit", verdict.alias("verdict"))
