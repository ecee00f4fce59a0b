"""Loading many landing days into one lasting fact table, in one distributed pass."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.operators import quality as QL
from faresight.operators.cleaning import clean_fare_lines, type_extras
from faresight.operators.enrich import build_fact
from faresight.operators.joins import stored_side
from faresight.operators.parallelism import spread
from faresight.plans import REPORT_AS_OF
from faresight.plans.jobs import refresh_kpis, replace_batches
from faresight.runtime import partition_values, work_dir
from faresight.sources.sinks import overwrite_table
from faresight.sources.tables import FARE_RECORDS, LANDING_FILES, read_partitioned, read_table


def is_late() -> Column:
    """Whether a line with its file's landing ``day`` was received on a later date."""
    return F.coalesce(F.to_date("received_at") > F.col("day"), F.lit(False))


def backfill_days(spark: SparkSession, records: DataFrame, files: DataFrame, fact_path: str, workspace: str,
                  first: _dt.date | None = None, last: _dt.date | None = None, as_of: str | _dt.datetime | None = None,
                  threshold: float = QL.DEFAULT_THRESHOLD, late_lines: bool = True) -> DataFrame:
    """Run the batches of all landing days from ``first`` to ``last`` (by default every day) into ``fact_path``.

    Each day's lines are cleaned, scored and gated on their own, as by the
    daily job, but all days share one pass: lines are staged once, scores are
    grouped by day, and the facts are written by day (``batch_id``). A day that
    fails adds nothing and doesn't stop others. A day that is run again has its
    facts replaced, by none if it now fails or has no lines, and other days
    stay. So a run may be stopped and started again, and running it twice
    changes nothing. Staging and the three KPI tables, which cover the whole
    fact table, are kept in ``workspace``.

    Returns one row per day on which a file landed: ``day``, ``lines_read``,
    ``quality_score`` and ``passed``, ``fact_rows_appended``, and the rows and
    mean total fare of the fact table up to that day.
    """
    landed = files.select("file_id", F.to_date("landed_at").alias("day"))
    if first is not None:
        landed = landed.where(F.col("day") >= F.lit(first))
    if last is not None:
        landed = landed.where(F.col("day") <= F.lit(last))
    landed = stored_side(landed.withColumn("batch_id", F.date_format("day", "yyyyMMdd")))
    lines = spread(records).join(landed, "file_id")
    if not late_lines:
        lines = lines.where(~is_late())
    overwrite_table(clean_fare_lines(lines.drop("day"), as_of).drop("file_id", "line_no", "received_at"), f"{workspace}/staging")
    staged = spark.read.parquet(f"{workspace}/staging")

    report = QL.with_gate(QL.quality_report(staged, ["batch_id"]), threshold)
    report = stored_side(report.select("batch_id", F.col("total_rows").alias("lines_read"), "quality_score", "passed"))
    passed = staged.join(report.where("passed").select("batch_id"), "batch_id", "left_semi")
    facts = build_fact(type_extras(passed), as_of)
    days = stored_side(landed.select("day", "batch_id").distinct())
    replace_batches(facts, [r[0] for r in days.select("batch_id").collect()], fact_path)

    known = partition_values(spark, fact_path, "batch_id")
    stored = read_partitioned(spark, fact_path) if known else facts.limit(0)
    refresh_kpis(stored, f"{workspace}/kpis")

    per_day = stored.groupBy("batch_id").agg(F.count("*").alias("rows"), F.sum("total_fare").alias("fares"))
    # One row per day: a single ordered window over them stays small.
    to_date = Window.orderBy("batch_id")
    totals = days.join(per_day, "batch_id", "full").withColumns(
        {"rows_to_date": F.coalesce(F.sum("rows").over(to_date), F.lit(0)), "fares_to_date": F.sum("fares").over(to_date)})
    return totals.where("day is not null").join(report, "batch_id", "left").select(
        "day", F.coalesce("lines_read", F.lit(0)).cast("bigint").alias("lines_read"), "quality_score",
        F.coalesce("passed", F.lit(False)).alias("passed"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("fact_rows_appended"),
        F.col("rows_to_date").cast("bigint").alias("fact_rows_to_date"),
        F.try_divide(F.col("fares_to_date"), F.col("rows_to_date")).alias("avg_total_fare_to_date"))


def backfill_landing_days(spark: SparkSession, data_dir: str, first: _dt.date | None = None, last: _dt.date | None = None,
                          as_of: str = REPORT_AS_OF, fact_path: str | None = None) -> DataFrame:
    """Run every landing day's batch into one fact table, new unless ``fact_path`` names one, and report each day."""
    workspace = work_dir(spark, "backfill")
    return backfill_days(spark, read_table(spark, data_dir, FARE_RECORDS), read_table(spark, data_dir, LANDING_FILES),
                         fact_path or f"{workspace}/fare_facts", workspace, first, last, as_of)


def catch_up_days(spark: SparkSession, records: DataFrame, files: DataFrame, fact_path: str, workspace: str,
                  as_of: str | _dt.datetime | None = None, threshold: float = QL.DEFAULT_THRESHOLD) -> DataFrame:
    """Run the days again that have lines received after their landing day, each over all its lines.

    Their facts at ``fact_path`` are replaced, by none if a day now fails; other
    days stay, and the KPI tables in ``workspace`` then cover the whole fact table.
    Doing it twice changes nothing. Returns the report of :func:`backfill_days`
    for these days, with their number of ``late_lines``.
    """
    landed = files.select("file_id", F.to_date("landed_at").alias("day"))
    late = stored_side(records.select("file_id", "received_at").join(landed, "file_id").where(is_late())
                       .groupBy("day").agg(F.count(F.lit(1)).alias("late_lines")))
    again = files.join(late, F.to_date("landed_at") == late["day"], "left_semi")
    return backfill_days(spark, records, again, fact_path, workspace, as_of=as_of, threshold=threshold).join(late, "day")


def catch_up_late_lines(spark: SparkSession, data_dir: str, as_of: str = REPORT_AS_OF, fact_path: str | None = None) -> DataFrame:
    """Load every landing day without its late lines, then catch up the days that have some, and compare both runs."""
    workspace = work_dir(spark, "catch_up")
    fact_path = fact_path or f"{workspace}/fare_facts"
    records, files = read_table(spark, data_dir, FARE_RECORDS), read_table(spark, data_dir, LANDING_FILES)

    def verdicts(report: DataFrame, run: str) -> list[Column]:
        return [report["quality_score"].alias(f"score_{run}"), report["passed"].alias(f"passed_{run}"), report["fact_rows_appended"].alias(f"facts_{run}")]

    first = backfill_days(spark, records, files, fact_path, workspace, as_of=as_of, late_lines=False)
    # Stored now, because the catch-up replaces the facts that the report counts.
    before = stored_side(first.select("day", *verdicts(first, "before")))
    second = catch_up_days(spark, records, files, fact_path, workspace, as_of)
    after = second.select("day", "late_lines", *verdicts(second, "after"))
    return after.join(before, "day").select("day", "late_lines", *before.columns[1:], *after.columns[2:])
