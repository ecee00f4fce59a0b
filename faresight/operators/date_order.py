"""Slash dates read in each sender's own order, which its other dates reveal.

'05/04/2025 09:00' is the 5th of April for one sender and the 4th of May for
another. A date such as '25/04/2025' fits only one order, so it votes for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.text import strip_space
from faresight.functions.times import DAY_FIRST, ISO_ONLY, MONTH_FIRST, parse_timestamp, parse_with_layout
from faresight.operators import TIME_COLUMNS


def with_sender(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``sender``, the supplier of each line's file; null, as one more sender, for unknown files."""
    return lines.join(files.select("file_id", F.col("supplier").alias("sender")), "file_id", "left")


def _lead(text: Column) -> Column:
    """1 for a time that is real only with the day first, -1 only with the month first, else 0."""
    day, month = (parse_with_layout(strip_space(text), layout).isNotNull().cast("int") for layout in (DAY_FIRST, MONTH_FIRST))
    return day - month


def sender_orders(lines: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """One row per ``sender`` of raw lines: the ``date_order`` with more votes, 'day_first' in a tie."""
    lead = sum((_lead(F.col(c)) for c in columns), F.lit(0))
    order = F.when(F.sum(lead) < 0, F.lit("month_first")).otherwise(F.lit("day_first"))
    return lines.groupBy("sender").agg(order.alias("date_order"))


def with_date_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace ``sender`` of each line by the sender's ``date_order``."""
    named = orders.withColumnRenamed("sender", "known_sender")
    return lines.join(named, lines["sender"].eqNullSafe(named["known_sender"]), "left").drop("sender", "known_sender")


def parse_in_order(text: Column, order: Column) -> Column:
    """Read ISO times as always and slash times only in the given order."""
    slashes = F.when(order == "month_first", parse_timestamp(text, (MONTH_FIRST,))).otherwise(parse_timestamp(text, (DAY_FIRST,)))
    return F.coalesce(parse_timestamp(text, ISO_ONLY), slashes)
