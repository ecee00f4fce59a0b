"""Fact table maintenance: load history and removal of rows from repeated loads.

A load is one (batch_id, processed_at) pair. Both operators first reduce
the fact table to one row per load with partial aggregation, so a batch
holding a large share of all rows never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators.joins import stored_side


def loads(facts: DataFrame) -> DataFrame:
    """One row per load: ``batch_id``, ``processed_at``, ``rows``."""
    return facts.groupBy("batch_id", "processed_at").agg(F.count(F.lit(1)).alias("rows"))


def load_history(facts: DataFrame) -> DataFrame:
    """Per batch: ``loads`` (distinct load times), ``total_rows``, ``first_load_rows``, ``last_load_at``."""
    return loads(facts).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.min_by("rows", "processed_at").cast("bigint").alias("first_load_rows"),
        F.max("processed_at").alias("last_load_at"),
    )


def latest_loads(facts: DataFrame) -> DataFrame:
    """One row per batch: the ``processed_at`` of its latest load."""
    return facts.groupBy("batch_id").agg(F.max("processed_at").alias("processed_at"))


def dedupe_reloads(facts: DataFrame) -> DataFrame:
    """Keep only the rows of each batch's latest load; idempotent.

    Exact copies within the kept load stay. The per-batch maxima table has
    one row per batch and is broadcast when its checked size allows, so the
    fact table itself is never shuffled.
    """
    keep = stored_side(latest_loads(facts))
    return facts.join(keep, ["batch_id", "processed_at"], "left_semi").select(*facts.columns)
