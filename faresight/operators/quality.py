"""Data quality: per-row issues, the thirteen-metric report, profiles and gates.

The report fuses every counter into one plan. Rows are first grouped by
the duplicate key (plus any report grouping), which counts repeats and
partially sums the issue counters with map-side combining; a second,
much smaller aggregation then sums per report group. No group is ever
gathered into one task, so a hot airline or file does not skew the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.functions.money import nan_to_null
from faresight.operators import DUPLICATE_KEY, FARE_COLUMNS, KEY_COLUMNS, REQUIRED_COLUMNS

# Largest accepted gap between a total and base + tax, and the passing score.
DEFAULT_TOLERANCE = 0.01
DEFAULT_THRESHOLD = 90.0

# Report fields in order: nine issue counters, then duplicates, rows, valid rows, score.
ISSUE_COUNTERS = (
    "null_airlines", "null_source", "null_destination", "null_base_fare", "null_total_fare",
    "negative_base_fare", "negative_tax", "negative_total_fare", "inconsistent_totals",
)
REPORT_COLUMNS = ISSUE_COUNTERS + ("duplicates", "total_rows", "valid_rows", "quality_score")
# Per-row issue names, in report order.
ISSUE_NAMES = (
    "null_airline", "null_source", "null_destination", "null_base_fare", "null_total_fare",
    "negative_base_fare", "negative_tax", "negative_total_fare", "inconsistent_total",
)


class EmptyTableError(ValueError):
    """The table has no rows."""


class MissingColumnsError(ValueError):
    """Required columns are absent."""


class QualityGateError(ValueError):
    """The quality score is below the threshold."""


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def inconsistent_total(base: Column, tax: Column, total: Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """All three fares present and the total off base + tax by more than ``tolerance``.

    Evaluated in double precision in this order, so 100.01 against 100 counts
    and 10.01 against 10 does not. Null when a fare is missing.
    """
    b, x, t = nan_to_null(base), nan_to_null(tax), nan_to_null(total)
    return F.when(b.isNotNull() & x.isNotNull() & t.isNotNull(), F.abs(t - (b + x)) > tolerance)


def issue_flags(tolerance: float = DEFAULT_TOLERANCE) -> list[tuple[str, Column]]:
    """The nine per-row issue predicates, by report counter name."""
    a, s, d = F.col("airline"), F.col("source"), F.col("destination")
    b, x, t = F.col("base_fare"), F.col("tax_and_surcharge"), F.col("total_fare")
    return [
        ("null_airlines", _blank(a)),
        ("null_source", _blank(s)),
        ("null_destination", _blank(d)),
        ("null_base_fare", nan_to_null(b).isNull()),
        ("null_total_fare", nan_to_null(t).isNull()),
        ("negative_base_fare", b < 0),
        ("negative_tax", x < 0),
        ("negative_total_fare", t < 0),
        ("inconsistent_totals", inconsistent_total(b, x, t, tolerance)),
    ]


def _score(valid: Column, total: Column) -> Column:
    return F.try_divide(valid.cast("double"), total.cast("double")) * F.lit(100.0)


def tuple_counts(
    df: DataFrame, by: Sequence[str] = (), tolerance: float = DEFAULT_TOLERANCE,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> DataFrame:
    """First level of the report: per ``by`` group and duplicate-key tuple, the row
    count ``_n`` and the nine issue counts. NaN and null each form their own group."""
    flags = issue_flags(tolerance)
    return df.groupBy(*by, *duplicate_key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(flag).alias(name) for name, flag in flags]
    )


def report_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Finish the report from summed counters, ``total_rows`` and ``duplicates``:
    nulls become 0, ``valid_rows`` = rows minus the nine counters, and the score."""
    counters = [F.coalesce(F.col(n), F.lit(0)) for n in ISSUE_COUNTERS]
    issues = counters[0]
    for c in counters[1:]:
        issues = issues + c
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    valid = (total - issues).cast("bigint")
    return totals.select(
        *by,
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ISSUE_COUNTERS],
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("bigint").alias("duplicates"),
        total.alias("total_rows"),
        valid.alias("valid_rows"),
        _score(valid, total).alias("quality_score"),
    )


def report_from_tuples(per_tuple: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Second level of the report: sum the tuple counts per ``by`` group."""
    by = list(by)
    sums = [F.sum(name).cast("bigint").alias(name) for name in ISSUE_COUNTERS]
    totals = [F.sum("_n").cast("bigint").alias("total_rows"), F.sum(F.col("_n") - 1).cast("bigint").alias("duplicates")]
    agg = per_tuple.groupBy(*by).agg(*sums, *totals) if by else per_tuple.agg(*sums, *totals)
    return report_from_totals(agg, by)


def quality_report(
    df: DataFrame, by: Sequence[str] = (), tolerance: float = DEFAULT_TOLERANCE,
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> DataFrame:
    """The quality report, one row overall or one row per ``by`` group.

    Counters: blank keys (null or ''), null or NaN base and total (tax is not
    checked), negative fares, inconsistent totals; ``duplicates`` = rows
    minus distinct duplicate-key tuples (nulls equal, NaN equal);
    ``valid_rows`` = rows minus the nine counters, unclamped; the score is
    ``valid_rows / total_rows * 100`` (null for no rows).
    """
    return report_from_tuples(tuple_counts(df, by, tolerance, duplicate_key), by)


def with_gate(report: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``passed`` = score at least ``threshold`` (exactly the threshold passes)."""
    return report.withColumn("passed", F.coalesce(F.col("quality_score") >= F.lit(float(threshold)), F.lit(False)))


def gate_verdict(report: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: ``quality_score``, ``threshold``, ``passed``."""
    return with_gate(report, threshold).select(
        "quality_score", F.lit(float(threshold)).alias("threshold"), "passed"
    )


def enforce_gate(report_row, threshold: float = DEFAULT_THRESHOLD) -> None:
    """Raise :class:`QualityGateError` when a collected report row scores below ``threshold``."""
    score = report_row["quality_score"]
    if score is None or score < threshold:
        raise QualityGateError(f"the table scores {score}, and at least {threshold} is needed to go on")


def row_issues(df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add ``issues`` (names of the issues a row carries, in report order) and ``issue_count``."""
    names = [
        F.when(F.coalesce(flag, F.lit(False)), F.lit(issue))
        for issue, (_, flag) in zip(ISSUE_NAMES, issue_flags(tolerance))
    ]
    issues = F.filter(F.array(*names), lambda v: v.isNotNull())
    return df.withColumn("issues", issues).withColumn("issue_count", F.size("issues").cast("int"))


def nonempty_verdict(df: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and ``nonempty``."""
    return df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("nonempty", F.col("total_rows") > 0)


def require_rows(df: DataFrame) -> None:
    """Raise :class:`EmptyTableError` on a table without rows."""
    if df.isEmpty():
        raise EmptyTableError("the table to validate is empty; was anything ingested?")


def columns_verdict(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: ``position`` (from 1), ``column_name``, ``present``."""
    spark = df.sparkSession
    rows = [(i + 1, c, c in df.columns) for i, c in enumerate(required)]
    return spark.createDataFrame(rows, "position int, column_name string, present boolean")


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise :class:`MissingColumnsError` naming every absent required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"the table lacks {', '.join(missing)}; it has {', '.join(df.columns)}")


def _unpivot_one_row(agg: DataFrame, names: Sequence[str], fields: Sequence[str], label: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(label), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return agg.select(F.inline(F.array(*structs)))


def blank_key_counts(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Per key column: ``blank`` = null or exactly '' rows, ``pct`` = blank / rows * 100."""
    n = F.count(F.lit(1))
    agg = df.agg(*[F.count_if(_blank(F.col(k))).alias(f"{k}__blank") for k in keys], n.alias("_rows"))
    agg = agg.select("*", *[(F.try_divide(F.col(f"{k}__blank").cast("double"), F.col("_rows").cast("double")) * 100.0).alias(f"{k}__pct") for k in keys])
    return _unpivot_one_row(agg, keys, ["blank", "pct"], "column_name")


def null_fare_counts(df: DataFrame, columns: Sequence[str] = ("base_fare", "total_fare")) -> DataFrame:
    """Per fare column: ``nulls`` = null or NaN rows, ``pct`` = nulls / rows * 100."""
    n = F.count(F.lit(1))
    agg = df.agg(*[F.count_if(nan_to_null(F.col(c)).isNull()).alias(f"{c}__nulls") for c in columns], n.alias("_rows"))
    agg = agg.select("*", *[(F.try_divide(F.col(f"{c}__nulls").cast("double"), F.col("_rows").cast("double")) * 100.0).alias(f"{c}__pct") for c in columns])
    return _unpivot_one_row(agg, columns, ["nulls", "pct"], "column_name")


def negative_fare_counts(df: DataFrame) -> DataFrame:
    """One row: rows below 0 per fare; null and NaN are not negative."""
    return df.agg(
        F.count_if(F.col("base_fare") < 0).alias("negative_base_fare"),
        F.count_if(F.col("tax_and_surcharge") < 0).alias("negative_tax"),
        F.count_if(F.col("total_fare") < 0).alias("negative_total_fare"),
    )


def inconsistent_total_count(df: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row: ``inconsistent_totals`` among ``checked_rows`` (all three fares present)."""
    flag = inconsistent_total(F.col("base_fare"), F.col("tax_and_surcharge"), F.col("total_fare"), tolerance)
    return df.agg(F.count_if(flag).alias("inconsistent_totals"), F.count(flag).alias("checked_rows"))


PROFILE_FIELDS = ("count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
QUARTILES = (0.25, 0.5, 0.75)
# Slices of the value range for exact quantiles: each spans about 0.3 % of its values.
SLICES_PER_DOUBLING = 256


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for every non-null, non-NaN value of the columns."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).cast("double").alias("v")) for c in columns
    ]))
    return df.select(pairs.alias("p")).select("p.*").where(F.col("v").isNotNull())


def quantile_table(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, interpolating linearly between
    order statistics (``p * (n - 1)``, as for 1, 2, 3, 4 → 1.75, 2.5, 3.25).

    Rows are counted per distinct value first, and fares in cents have few
    distinct values however many rows there are. The counts are then summed in
    value order in two levels, over slices of the value range and within each
    slice, so no task holds a whole group. Null keys and null or NaN values are
    skipped. Columns: the keys, ``rows`` (values in the group) and
    ``quantiles``, one for each of ``probs``; a group without values is absent.
    """
    keys, v = list(keys), F.col("v")
    groups = [F.col(k).isNotNull() for k in keys]
    counts = (
        rows.select(*keys, nan_to_null(F.col(value).cast("double")).alias("v")).where(reduce(Column.__and__, groups, v.isNotNull()))
        .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("slice", F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * SLICES_PER_DOUBLING))
    )
    slices = counts.groupBy(*keys, "slice").agg(F.sum("n").alias("in_slice")).select(
        *keys, "slice", F.sum("in_slice").over(Window.partitionBy(*keys)).alias("total"),
        (F.sum("in_slice").over(Window.partitionBy(*keys).orderBy("slice")) - F.col("in_slice")).alias("before"),
    )
    end = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "slice").orderBy("v"))
    ranked = counts.join(slices, [*keys, "slice"]).select(*keys, "v", "n", "total", end.alias("end"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("end") - F.col("n")) & (rank < F.col("end")), v))

    places = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    found = ranked.groupBy(*keys).agg(
        F.max("total").alias("total"), *[value_at(F.floor(h)).alias(f"low_{i}") for i, h in enumerate(places)],
        *[value_at(F.ceil(h)).alias(f"high_{i}") for i, h in enumerate(places)],
    )

    def between(i: int, place: Column) -> Column:
        low, high, part = F.col(f"low_{i}"), F.col(f"high_{i}"), place - F.floor(place)
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return found.select(*keys, F.col("total").cast("bigint").alias("rows"), F.array(*[between(i, h) for i, h in enumerate(places)]).alias("quantiles"))


def grouped_exact_quantiles(pairs: DataFrame, group: str, value: str, probs: Sequence[float]) -> dict:
    """:func:`quantile_table` of few groups as ``{group: [quantile per prob]}``."""
    return {r[group]: r["quantiles"] for r in quantile_table(pairs, [group], value, probs).collect()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> dict:
    """Exact quantiles of each column (see :func:`grouped_exact_quantiles`);
    ``{column: [quantile per prob]}``, with ``None`` for a column without values."""
    found = grouped_exact_quantiles(_values(df, columns), "column_name", "v", probs)
    return {c: found.get(c, [None] * len(probs)) for c in columns}


def describe_fares(
    df: DataFrame, columns: Sequence[str] = FARE_COLUMNS, exact: bool = True, accuracy: int = 10000
) -> DataFrame:
    """Per fare column over non-null, non-NaN values: count, mean, sample stddev,
    min, quartiles and max.

    ``exact`` quartiles interpolate linearly between order statistics (1, 2,
    3, 4 give 1.75, 2.5, 3.25) from counts per distinct value (see
    :func:`exact_quantiles`); ``exact=False`` gives ``percentile_approx``
    quartiles, values present in the column, in a single pass.
    """
    aggs = []
    for c in columns:
        v = nan_to_null(F.col(c))
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"))
    stats = df.agg(*aggs)
    if exact:
        quartiles = exact_quantiles(df, columns)
        stats = stats.select("*", *[
            F.lit(q).cast("double").alias(f"{c}__p{p}") for c in columns for q, p in zip(quartiles[c], (25, 50, 75))
        ])
    else:
        stats = stats.select("*", *[
            F.col(f"{c}__q")[i].cast("double").alias(f"{c}__p{p}") for c in columns for i, p in enumerate((25, 50, 75))
        ])
    return _unpivot_one_row(stats, columns, PROFILE_FIELDS, "column_name")


def duplicate_groups(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Every key tuple that occurs more than once, with ``occurrences`` (nulls and NaN group)."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def duplicate_count(df: DataFrame, key: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """One row: ``duplicates`` = rows minus distinct key tuples; 0 for no rows."""
    per_tuple = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_tuple.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10, count_name: str = "bookings") -> DataFrame:
    """The ``k`` most frequent non-null value combinations, ranked 1..k.

    Ties break by the values ascending in code-point order. Counting uses
    partial aggregation and the top-k is a distributed take-ordered.
    """
    cols = list(columns)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    counts = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), *[F.col(c).asc() for c in cols]]
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *cols, count_name)
