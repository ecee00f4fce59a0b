"""Fact enrichment: validity filter, travel season, peak flag and load stamp."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.season import DEFAULT_CALENDAR, NON_PEAK, UNKNOWN, Calendar, is_peak, season_of
from faresight.functions.times import as_timestamp_ntz
from faresight.operators import KEY_COLUMNS
from faresight.operators.cleaning import audit_stamp

SEASON_DATE_CANDIDATES = ("departure_date_and_time", "booking_date", "departure_date")


def valid_booking(keys: Sequence[str] = KEY_COLUMNS):
    """Keys non-null, base and total fares at least 0; null or NaN fares fail."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    for c in ("base_fare", "total_fare"):
        cond = cond & (F.col(c) >= 0) & ~F.isnan(F.col(c))
    return cond


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep bookings fit for the fact table. Blank keys, null tax, wrong totals and repeats stay."""
    return df.where(valid_booking())


def with_season(
    df: DataFrame, date_col: str | None = "departure_date_and_time", calendar: Calendar = DEFAULT_CALENDAR,
    name: str = "season",
) -> DataFrame:
    """Label each row's date with its season; a missing column gives Unknown everywhere."""
    if date_col is None or date_col not in df.columns:
        return df.withColumn(name, F.lit(UNKNOWN))
    return df.withColumn(name, season_of(F.col(date_col), calendar))


def with_peak_flag(
    df: DataFrame, non_peak: Sequence[str] = NON_PEAK, season_col: str = "season", name: str = "is_peak_season"
) -> DataFrame:
    """Add the peak flag: true unless the season is one of ``non_peak``."""
    return df.withColumn(name, is_peak(F.col(season_col), non_peak))


def season_date(df: DataFrame, candidates: Sequence[str] = SEASON_DATE_CANDIDATES) -> DataFrame:
    """Add ``season_date`` from the first candidate column the table has.

    The choice is made once per table, never per row; without any candidate
    the date is null. Dates become midnight timestamps.
    """
    types = dict(df.dtypes)
    chosen = next((c for c in candidates if c in types), None)
    if chosen is None:
        return df.withColumn("season_date", F.lit(None).cast("timestamp_ntz"))
    return df.withColumn("season_date", as_timestamp_ntz(F.col(chosen), types[chosen]))


def build_fact(
    staging: DataFrame, as_of: str | _dt.datetime | None = None, calendar: Calendar = DEFAULT_CALENDAR,
    non_peak: Sequence[str] = NON_PEAK,
) -> DataFrame:
    """Staging rows to fact rows: filter valid bookings, add season, peak flag and
    ``processed_at``. All staging columns pass through unchanged."""
    return (
        staging.transform(filter_valid)
        .transform(lambda df: with_season(df, "departure_date_and_time", calendar))
        .transform(lambda df: with_peak_flag(df, non_peak))
        .transform(lambda df: audit_stamp(df, "processed_at", as_of))
    )
