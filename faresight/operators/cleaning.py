"""Cleaning raw fare lines into typed staging rows.

All steps are narrow column expressions, so a cleaning chain fuses into one
whole-stage-codegen stage with the scan and needs no shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.money import nan_to_null, parse_money
from faresight.functions.text import col, is_missing, strip_space
from faresight.functions.times import ISO_ONLY, Layout, parse_timestamp
from faresight.operators import FARE_COLUMNS, KEY_COLUMNS, TIME_COLUMNS
from faresight.runtime import as_of_text

UNKNOWN_KEY = "Unknown"


def null_tokens(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing-value tokens and empty strings become null in every text column.

    Matching is exact: padded or differently cased tokens stay, as do blank values.
    """
    text_cols = {n for n, t in df.dtypes if t == "string"}
    targets = text_cols if columns is None else set(columns) & text_cols
    return df.select(*[F.when(~is_missing(col(c)), col(c)).alias(c) if c in targets else col(c) for c in df.columns])


def fill_key(c: Column, default: str = UNKNOWN_KEY) -> Column:
    """Missing key gives ``default``; otherwise strip white space (so blank gives '').

    The result is never null, and is declared so (the coalesce changes no
    value), which lets the optimizer drop later null checks on filled keys.
    """
    return F.when(is_missing(c), F.lit(default)).otherwise(F.coalesce(strip_space(c), F.lit("")))


def fill_and_trim_keys(
    df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, default: str = UNKNOWN_KEY
) -> DataFrame:
    """Fill missing keys with ``default`` and strip the rest.

    Filling comes first, so a blank key becomes '' rather than ``default``.
    """
    present = [k for k in keys if k in df.columns]
    return df.withColumns({k: fill_key(F.col(k), default) for k in present})


def parse_money_fields(df: DataFrame, columns: Sequence[str] = FARE_COLUMNS) -> DataFrame:
    """Parse fare text columns to doubles by the scrub-and-parse rule."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_money(F.col(c)) for c in present})


def repaired_total(base: Column, tax: Column, total: Column) -> Column:
    """Total fare, replaced by base + tax where it is null, NaN or 0.

    A wrong non-zero total is kept. A missing base or tax makes the repair null.
    """
    b, x, t = nan_to_null(base), nan_to_null(tax), nan_to_null(total)
    return F.when(t.isNull() | (t == 0), b + x).otherwise(t)


def repair_total(
    df: DataFrame, total: str = "total_fare", base: str = "base_fare", tax: str = "tax_and_surcharge",
    into: str | None = None,
) -> DataFrame:
    """Recompute missing or zero totals; needs all three columns, else unchanged."""
    if not {total, base, tax} <= set(df.columns):
        return df
    return df.withColumn(into or total, repaired_total(F.col(base), F.col(tax), F.col(total)))


def parse_times(
    df: DataFrame, columns: Sequence[str] = TIME_COLUMNS, layouts: tuple[Layout, ...] = ISO_ONLY
) -> DataFrame:
    """Parse timestamp text columns to ``timestamp_ntz``; unparseable gives null."""
    present = [c for c in columns if c in df.columns and dict(df.dtypes)[c] == "string"]
    return df.withColumns({c: parse_timestamp(F.col(c), layouts) for c in present})


def audit_stamp(df: DataFrame, name: str, as_of: str | _dt.datetime | None = None) -> DataFrame:
    """Add one wall-clock time, fixed for the whole job, to every row."""
    return df.withColumn(name, F.lit(as_of_text(as_of)).cast("timestamp_ntz"))


def has_any_key(columns: Sequence[str], tokens: bool = True) -> Column:
    """True when at least one key column is present.

    With ``tokens`` a key is missing when null, '' or a missing-value token
    (raw lines); without, only when null (keys already filled).
    """
    missing = is_missing if tokens else (lambda c: c.isNull())
    all_missing = F.lit(True)
    for k in columns:
        all_missing = all_missing & missing(F.col(k))
    return ~all_missing


def drop_keyless(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS, tokens: bool = True) -> DataFrame:
    """Drop rows whose key columns are all missing; one present key keeps a row.

    On raw lines (``tokens``) null, '' and the missing-value tokens are
    missing. After keys are filled only null is, so no row is dropped there.
    """
    present = [k for k in keys if k in df.columns]
    return df.where(has_any_key(present, tokens)) if present else df


def clean_fare_lines(
    raw: DataFrame, as_of: str | _dt.datetime | None = None, layouts: tuple[Layout, ...] = ISO_ONLY
) -> DataFrame:
    """The ingest cleaning chain over raw text lines, in the order the job applies it.

    Keys are filled then stripped, fares parsed and the total repaired, times
    parsed, ``created_at`` stamped, and rows without any key dropped, which
    never fires once keys are filled (a blank key is '', not null), so every
    line is kept. Other raw columns pass through as text.
    """
    return (
        raw.transform(fill_and_trim_keys)
        .transform(parse_money_fields)
        .transform(repair_total)
        .transform(lambda df: parse_times(df, TIME_COLUMNS, layouts))
        .transform(lambda df: audit_stamp(df, "created_at", as_of))
        .transform(lambda df: drop_keyless(df, KEY_COLUMNS, tokens=False))
    )


# Types the typed staging table gives the text columns that cleaning passes through.
EXTRA_COLUMN_TYPES = {"duration": "double", "booking_date": "date", "days_before_departure": "bigint"}


def type_extras(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Cast pass-through text columns to the typed staging types; text that does not
    parse becomes null (blank and token values included)."""
    types = EXTRA_COLUMN_TYPES if types is None else types
    text = {n for n, t in df.dtypes if t == "string"}
    return df.withColumns({c: strip_space(col(c)).try_cast(t) for c, t in types.items() if c in text})


def fares_without_nan(df: DataFrame, columns: Sequence[str] = FARE_COLUMNS) -> DataFrame:
    """Read NaN fares as null (for stores that cannot hold NaN)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c)) for c in present})


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order, for a person to inspect."""
    return df.orderBy(*[col(c).asc_nulls_first() for c in order]).limit(n)
