"""Travel seasons by a fixed month-day calendar that ignores the year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default calendar: season label, first and last (month, day), inclusive.
# A range whose end comes before its start wraps over the new year.
DEFAULT_CALENDAR: tuple[tuple[str, tuple[int, int], tuple[int, int]], ...] = (
    ("Eid_ul_Fitr", (4, 1), (4, 30)),
    ("Eid_ul_Adha_Summer", (6, 1), (7, 31)),
    ("Winter_Holiday", (12, 15), (1, 15)),
)
REGULAR = "Regular"
UNKNOWN = "Unknown"
OFF_PEAK = "Off-Peak"

# Season labels that are not peak travel. The documented Off-Peak label is
# opt-in through the ``non_peak`` parameters.
NON_PEAK = (REGULAR, UNKNOWN)
NON_PEAK_WITH_OFF_PEAK = (REGULAR, UNKNOWN, OFF_PEAK)

Calendar = Sequence[tuple[str, tuple[int, int], tuple[int, int]]]


def season_of(ts: Column, calendar: Calendar = DEFAULT_CALENDAR) -> Column:
    """Season label of a date or timestamp; never null (null input gives Unknown)."""
    month_day = F.month(ts) * 100 + F.dayofmonth(ts)
    label = F.when(ts.isNull(), F.lit(UNKNOWN))
    for name, (m1, d1), (m2, d2) in calendar:
        lo, hi = m1 * 100 + d1, m2 * 100 + d2
        inside = month_day.between(lo, hi) if lo <= hi else (month_day >= lo) | (month_day <= hi)
        label = label.when(inside, F.lit(name))
    return label.otherwise(F.lit(REGULAR))


def is_peak(season: Column, non_peak: Sequence[str] = NON_PEAK) -> Column:
    """True unless the label is exactly one of ``non_peak``."""
    return ~season.isin(*non_peak)
