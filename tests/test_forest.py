"""The regression forest: bins, splits against brute force, and equal forests from equal rows."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from faresight.operators.forest import Bins, Forest, best_split, find_bins


def _unexplained(label: np.ndarray, right: np.ndarray) -> float:
    return sum(((side - side.mean()) ** 2).sum() for side in (label[right], label[~right]) if len(side))


def test_split_explains_as_much_as_the_best_of_all():
    random = np.random.default_rng(5)
    for _ in range(20):
        number, category = random.integers(0, 6, 40), random.integers(0, 5, 40)
        label = random.normal(size=40) + np.array([3, 0, 2, 5, 1])[category] + number
        bins = Bins([np.arange(5) + 0.5, None], np.array([0, 6, 11]))
        codes = bins.codes(np.column_stack([number, category]))
        counts, sums = (sum(np.bincount(c, w, 11) for c in codes.T) for w in (np.ones(40), label))
        feature, right, left_mean, right_mean = best_split(counts, sums, bins)
        turned = np.frombuffer(right, bool)[(number, category)[feature]]
        every = [number > n for n in range(5)] + [np.isin(category, c) for k in range(1, 5) for c in combinations(range(5), k)]
        assert np.isclose(_unexplained(label, turned), min(_unexplained(label, r) for r in every))
        assert np.isclose(label[~turned].mean(), left_mean) and np.isclose(label[turned].mean(), right_mean)


def _rows(spark):
    rows = spark.range(3000).select((F.col("id") * 7919 % 3000).cast("double").alias("number"), (F.col("id") % 3).cast("double").alias("kind"))
    rows = rows.withColumn("label", F.col("number") + 1000 * (F.col("kind") == 1).cast("double"))
    return VectorAssembler(inputCols=["number", "kind"], outputCol="seen").transform(rows.repartition(3, "number").sortWithinPartitions("number"))


def test_bins_hold_about_equally_many_rows(spark):
    rows = _rows(spark).selectExpr("array(number, kind) AS features", "label")
    limits = find_bins(rows, [0, 3], 16).limits
    held = np.bincount(np.searchsorted(limits[0], np.arange(3000)))
    assert limits[1] is None and len(held) == 16 and held.max() < 2 * 3000 / 16


def test_equal_rows_give_equal_forests_that_follow_the_label(spark):
    forests = [Forest("seen", [0, 3], 5, 1, 6, 64).fit(_rows(spark)) for _ in range(2)]
    assert all((a == b).all() for a, b in zip(*(vars(f.trees).values() for f in forests)))
    error = forests[0].transform(_rows(spark)).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]
    assert error < 60


def test_constant_labels_are_predicted_as_they_are(spark):
    rows = _rows(spark).withColumn("label", F.lit(0.1))
    scored = Forest("seen", [0, 3], 3, 1, 3, 8).fit(rows).transform(rows)
    assert {round(r[0], 12) for r in scored.select("prediction").distinct().collect()} == {0.1}


def test_few_rows_are_predicted_within_their_range_and_none_are_refused(spark):
    rows = _rows(spark).withColumn("label", F.col("label") + 500)
    few = Forest("seen", [0, 3], 30, 1, 2, 8).fit(rows.where("number = 7"))
    assert few.transform(rows).agg(F.min("prediction"), F.max("prediction")).first() == rows.where("number = 7").select("label", "label").first()
    with pytest.raises(ValueError):
        Forest("seen", [0, 3], 2, 1, 2, 8).fit(rows.where("number < 0"))
