"""Properties that must hold for any input, checked on generated rows (odd values included)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faresight.functions.money import parse_money
from faresight.operators import kpis as K
from faresight.operators import quality as QL
from faresight.operators.cleaning import repair_total

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
KEYS = st.sampled_from(["Alpha", "Beta", "", " Alpha", "alpha", None])
FARES = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50, max_value=5000, allow_nan=False).map(lambda x: round(x, 2)))
ROW = st.tuples(KEYS, KEYS, KEYS, FARES, FARES, FARES, st.booleans())
SCHEMA = ("airline string, source string, destination string, base_fare double, tax_and_surcharge double, "
          "total_fare double, is_peak_season boolean")


def _bag(rows):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_repair_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = repair_total(df)
    assert _bag(repair_total(once).collect()) == _bag(once.collect())


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
@example(rows=[(None, "Alpha", "Alpha", None, None, None, False)])
def test_kpi_counts_sum_to_rows_with_keys(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("season", F.lit("Regular"))
    assert (K.airline_kpi(df).agg(F.coalesce(F.sum("booking_count"), F.lit(0))).first()[0]
            == sum(1 for r in rows if r[0] is not None))
    assert (K.route_kpi(df).agg(F.coalesce(F.sum("booking_count"), F.lit(0))).first()[0]
            == sum(1 for r in rows if r[1] is not None and r[2] is not None))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_report_does_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    one = QL.quality_report(df.coalesce(1)).first()
    many = QL.quality_report(df.repartition(5)).first()
    assert one == many
    assert one["total_rows"] == len(rows)


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789.,-BDTk $e", max_size=12), min_size=1, max_size=30))
def test_money_is_never_negative_and_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_money(F.col("v"))).collect()]
    for text, value in zip(texts, got):
        digits = "".join(ch for ch in text if ch in "0123456789.")
        ok = digits.count(".") <= 1 and any(ch.isdigit() for ch in digits)
        assert value == (float(digits) if ok else None)
