"""Session helpers: processing times and work folders."""

from __future__ import annotations

import datetime as dt

import pytest

from faresight.runtime import as_of_text, checkpoint_root, work_dir


def test_as_of_is_fixed_text_without_zone():
    assert as_of_text("2025-06-30 12:00:00") == "2025-06-30 12:00:00"
    assert as_of_text("2025-06-30T12:00:00+06:00") == "2025-06-30 12:00:00"
    assert as_of_text(dt.datetime(2025, 6, 30, 12)) == "2025-06-30 12:00:00"
    with pytest.raises(ValueError):
        as_of_text("yesterday")


def test_work_dirs_are_new_folders_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "kpis"), work_dir(spark, "kpis")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cluster_settings_are_valid_spark_settings(spark):
    from faresight.runtime import CLUSTER_SETTINGS

    for key, value in CLUSTER_SETTINGS.items():
        if key.startswith("spark.sql.") and "stateStore" not in key:
            previous = spark.conf.get(key, None)
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
