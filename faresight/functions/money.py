"""Fare text to numbers by the scrub-and-parse rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faresight.functions.text import is_missing

# After scrubbing only digits and dots remain; a number has at least one digit
# and at most one dot ('500.' and '.5' are numbers, '.' and '1.2.3' are not).
_SCRUBBED_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_money(c: Column) -> Column:
    """Parse fare text: missing tokens give null; otherwise every character except
    ASCII digits and '.' is deleted and the rest read as a decimal number.

    The minus sign is deleted with the rest, so results are never negative:
    '-5,200.50' gives 5200.5, 'Tk. 500' gives 0.5, '1.25E7' gives 1.257.
    """
    scrubbed = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(~is_missing(c) & scrubbed.rlike(_SCRUBBED_NUMBER), scrubbed.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN is not a value: read it as null, so filters and means skip it."""
    return F.when(~F.isnan(c), c)
