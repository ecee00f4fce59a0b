"""Timestamp text to ``timestamp_ntz`` through explicit layouts.

Each layout is a regular expression and a template that rebuilds a match as
``yyyy-MM-dd HH:mm:ss``; the rebuilt text is cast to ``timestamp_ntz``,
which rejects impossible dates such as 2025-02-30. Nothing depends on a
time zone: an offset at the end of an ISO value is dropped and the
wall-clock time kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from faresight.functions.text import strip_space

_OFFSET = r"(?:[+-]\d{2}:?\d{2}|Z)?"


@dataclass(frozen=True)
class Layout:
    """A timestamp layout: a full-match regex and the ``yyyy-MM-dd HH:mm:ss`` template of its groups."""

    name: str
    pattern: str
    template: str


# 'YYYY-MM-DD HH:MM:SS' or with 'T', optionally ending in a UTC offset.
ISO_DATE_TIME = Layout("yyyy-MM-dd HH:mm:ss", rf"^(\d{{4}})-(\d{{2}})-(\d{{2}})[ T](\d{{2}}):(\d{{2}}):(\d{{2}}){_OFFSET}$",
                       "$1-$2-$3 $4:$5:$6")
# 'YYYY-MM-DD' (midnight), optionally ending in a UTC offset.
ISO_DATE = Layout("yyyy-MM-dd", rf"^(\d{{4}})-(\d{{2}})-(\d{{2}}){_OFFSET}$", "$1-$2-$3 00:00:00")
# 'DD/MM/YYYY HH:MM', two-digit fields only.
DAY_FIRST = Layout("dd/MM/yyyy HH:mm", r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:00")
# 'MM/DD/YYYY HH:MM', two-digit fields only.
MONTH_FIRST = Layout("MM/dd/yyyy HH:mm", r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$1-$2 $4:$5:00")

ISO_ONLY = (ISO_DATE_TIME, ISO_DATE)
ISO_THEN_SLASHES = (ISO_DATE_TIME, ISO_DATE, DAY_FIRST, MONTH_FIRST)


def parse_with_layout(text: Column, layout: Layout) -> Column:
    """Parse already-stripped text with one layout; null when it does not fit."""
    rebuilt = F.regexp_replace(text, layout.pattern, layout.template)
    return F.when(text.rlike(layout.pattern), rebuilt.try_cast("timestamp_ntz"))


def parse_timestamp(c: Column, layouts: tuple[Layout, ...] = ISO_ONLY) -> Column:
    """Strip white space, then take the first layout that gives a real date and time."""
    text = strip_space(c)
    parsed = [parse_with_layout(text, layout) for layout in layouts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def as_timestamp_ntz(c: Column, data_type: str) -> Column:
    """A date, timestamp or text column as ``timestamp_ntz`` (dates at midnight)."""
    if data_type == "timestamp_ntz":
        return c
    if data_type == "string":
        return parse_timestamp(c)
    return c.cast("timestamp_ntz")
