"""The batch jobs: ingest, validate, build facts, refresh KPIs, retrain, and their compositions.

Each job is a function over DataFrames and table paths, so it runs the same
on a laptop and on a cluster. Row accounting uses observed metrics during
the writes themselves, never a second pass over the data.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faresight.operators import quality as QL
from faresight.operators.cleaning import clean_fare_lines, fares_without_nan, preview, type_extras
from faresight.operators.enrich import build_fact
from faresight.operators import model as M
from faresight.operators.parallelism import spread
from faresight.operators.quotes import fit_quote_model, quotable_cases
from faresight.plans import REPORT_AS_OF
from faresight.plans.cleaning import STAGED_LINE_COLUMNS
from faresight.plans.kpis import stack_kpis
from faresight.runtime import partition_values, work_dir
from faresight.sources.csv import MALFORMED_LINE, files_by_header, read_by_header, read_fare_csv
from faresight.sources.releases import publish
from faresight.sources.sinks import append_table, empty_partition, overwrite_partitions, overwrite_table
from faresight.sources.tables import FARE_FACTS, FARE_RECORDS, FARE_STAGING, LANDING_FILES, read_partitioned, read_table

LOG = logging.getLogger(__name__)

KPI_TABLES = ("kpi_avg_fare_by_airline", "kpi_seasonal_variation", "kpi_popular_routes")
# Columns of a delivered file with the standard header.
DELIVERED_COLUMNS = tuple(c for c in STAGED_LINE_COLUMNS if c not in ("file_id", "line_no", "received_at", "created_at"))
PREVIEW_ORDER = ("file_id", "line_no", "received_at")


@dataclass
class IngestResult:
    """What an ingest wrote: counts and a five-row preview of the staging table.

    Every row read is written, removed for lack of any key, or malformed;
    malformed lines are kept in ``malformed_path`` (None when there are none).
    """

    staging_path: str
    rows_read: int
    rows_written: int
    rows_removed: int
    preview: DataFrame
    rows_malformed: int = 0
    malformed_path: str | None = None


def ingest_lines(raw: DataFrame, staging_path: str, as_of: str | _dt.datetime | None = None) -> IngestResult:
    """Clean raw text lines and overwrite the staging table with them.

    Rows read and rows written are observed during the single write pass.
    Lines that the CSV reader marked as malformed never reach staging: they
    go, unchanged, to a new folder below the checkpoint folder.
    """
    read_obs, kept_obs = Observation("rows_read"), Observation("rows_kept")
    marked = MALFORMED_LINE in raw.columns
    malformed = F.col(MALFORMED_LINE) if marked else F.lit(None)
    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("n"), F.count(malformed).alias("bad"))
    if marked:
        counted = counted.where(F.col(MALFORMED_LINE).isNull()).drop(MALFORMED_LINE)
    cleaned = clean_fare_lines(counted, as_of).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    overwrite_table(cleaned, staging_path)
    rows_read, rows_bad, rows_kept = int(read_obs.get["n"]), int(read_obs.get["bad"]), int(kept_obs.get["n"])
    malformed_path = None
    if rows_bad:
        malformed_path = work_dir(raw.sparkSession, "malformed_lines")
        raw.where(F.col(MALFORMED_LINE).isNotNull()).write.parquet(malformed_path)
    LOG.info("ingest: %d rows read, %d written, %d without any key, %d malformed", rows_read, rows_kept,
             rows_read - rows_bad - rows_kept, rows_bad)
    staged = raw.sparkSession.read.parquet(staging_path)
    # Lines from the landing zone sort by file and line; plain CSV rows by every column.
    order = [c for c in PREVIEW_ORDER if c in staged.columns] or staged.columns
    return IngestResult(staging_path, rows_read, rows_kept, rows_read - rows_bad - rows_kept, preview(staged, order),
                        rows_bad, malformed_path)


def ingest_csv(spark: SparkSession, paths, staging_path: str, as_of: str | _dt.datetime | None = None,
               mode: str = "PERMISSIVE", multi_line: bool = False) -> IngestResult:
    """Read raw fare CSV files (header names cleaned, collisions refused) and ingest them.

    Turn on ``multi_line`` for files with line breaks inside quoted values.
    """
    return ingest_lines(spread(read_fare_csv(spark, paths, mode, multi_line)), staging_path, as_of)


@dataclass
class DeliveryResult(IngestResult):
    """An ingest of delivered files, with the paths of those refused for colliding header names."""

    refused_files: tuple[str, ...] = ()


def ingest_deliveries(spark: SparkSession, paths, staging_path: str, as_of: str | _dt.datetime | None = None,
                      file_id_pattern: str = "([^/]+)$") -> DeliveryResult:
    """Load delivered CSV files, each by its own header, and tie every staged row to its file.

    Quoted values may span lines. A file whose cleaned header names collide is
    refused whole and reported; the others are loaded. A line with more or fewer
    fields than its header is kept, unchanged, in ``malformed_path`` and never
    staged. ``file_id`` of both is what the first group of ``file_id_pattern``
    finds in the file's path, by default its name. Columns of the standard
    header that a file lacks are null, and its other columns stay as text.
    """
    groups, refused = files_by_header(spark, [paths] if isinstance(paths, str) else list(paths))
    if refused:
        LOG.warning("refused %s: the cleaned header names collide", ", ".join(refused))
    if groups:
        raw = spread(read_by_header(spark, groups, multi_line=True, file_column="file_id"))
        raw = raw.withColumn("file_id", F.regexp_extract("file_id", file_id_pattern, 1))
    else:
        raw = spark.createDataFrame([], f"file_id string, {MALFORMED_LINE} string")
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in DELIVERED_COLUMNS if c not in raw.columns})
    return DeliveryResult(**vars(ingest_lines(raw, staging_path, as_of)), refused_files=tuple(refused))


def ingest_raw_to_staging(spark: SparkSession, data_dir: str, staging_path: str | None = None,
                          as_of: str = REPORT_AS_OF) -> DataFrame:
    """Clean every landed line into a fresh staging table and read it back whole.

    The row counts and the first five staged rows are logged.
    """
    target = staging_path or work_dir(spark, "fare_staging")
    result = ingest_lines(spread(read_table(spark, data_dir, FARE_RECORDS)), target, as_of)
    for row in result.preview.collect():
        LOG.info("staged: %s", row)
    return spark.read.parquet(target).select(*STAGED_LINE_COLUMNS)


@dataclass
class ValidationResult:
    """The validation verdict: report with ``passed``, fare profile and top-k lists."""

    report: DataFrame
    profile: DataFrame
    top_airlines: DataFrame
    top_routes: DataFrame
    passed: bool


def validate_staging(staging: DataFrame, threshold: float = QL.DEFAULT_THRESHOLD,
                     raise_on_failure: bool = True) -> ValidationResult:
    """Validate a staging table: non-empty, required columns, report, profile, top-k, gate.

    Fails on an empty table before any other check and names every missing
    required column. The report, profile and lists are a few rows each; they
    are computed once and kept.
    """
    QL.require_rows(staging)
    QL.require_columns(staging)
    report_df = QL.with_gate(QL.quality_report(staging), threshold)
    row = report_df.first()

    def kept(df: DataFrame) -> DataFrame:
        return staging.sparkSession.createDataFrame(df.collect(), df.schema)

    result = ValidationResult(
        report=staging.sparkSession.createDataFrame([row], report_df.schema),
        profile=kept(QL.describe_fares(staging)),
        top_airlines=kept(QL.top_values(staging, ["airline"], 10)),
        top_routes=kept(QL.top_values(staging, ["source", "destination"], 10)),
        passed=bool(row["passed"]),
    )
    if raise_on_failure:
        QL.enforce_gate(row, threshold)
    return result


def append_facts(staging: DataFrame, fact_path: str, as_of: str | _dt.datetime | None = None,
                 batch_id: str | None = None) -> int:
    """Build fact rows from staging and add them to the fact table; returns rows written.

    With a ``batch_id`` the table is partitioned by it and only that batch's
    partition is replaced, so rerunning a batch never duplicates it.
    """
    facts = build_fact(staging, as_of)
    if batch_id is None:
        return append_table(facts, fact_path)
    return replace_batches(facts.withColumn("batch_id", F.lit(batch_id)), [batch_id], fact_path)


def replace_batches(facts: DataFrame, batches, fact_path: str) -> int:
    """Make ``facts`` all that the fact table holds of the given batches; returns rows written.

    Batches that now have no rows are emptied if the table had some; other
    batches stay. Doing it again, or again after a stop, gives the same table.
    """
    written = overwrite_partitions(facts, fact_path, ["batch_id"])
    stored = set(batches) & set(partition_values(facts.sparkSession, fact_path, "batch_id"))
    filled = {r[0] for r in facts.select("batch_id").distinct().collect()} if stored else set()
    for batch in sorted(stored - filled):
        empty_partition(facts, fact_path, "batch_id", batch)
    return written


def refresh_kpis(facts: DataFrame, kpi_dir: str) -> dict[str, str]:
    """Recompute the three KPI tables from the whole fact table and replace them together.

    Readers of the release folder ``kpi_dir`` (see :mod:`faresight.sources.releases`)
    find the old three until all new ones are written. Returns their paths.

    The facts are first reduced to one row per (airline, season, peak flag,
    route) with partial sums, a grain bounded by the key vocabularies; the
    three KPIs are then rolled up from that small, persisted grain instead of
    scanning the facts three times.
    """
    total = F.when(~F.isnan("total_fare"), F.col("total_fare"))
    base = F.when(~F.isnan("base_fare"), F.col("base_fare"))
    grain = facts.groupBy("airline", "season", "is_peak_season", "source", "destination").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(base).alias("sum_base"), F.count(base).alias("n_base"),
        F.sum(total).alias("sum_total"), F.count(total).alias("n_total"),
    ).persist()

    def rollup(keys, measures):
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        return grain.where(present).groupBy(*keys).agg(*measures)

    mean_total = F.try_divide(F.sum("sum_total"), F.sum("n_total"))
    tables = {
        "kpi_avg_fare_by_airline": rollup(["airline"], [
            F.try_divide(F.sum("sum_base"), F.sum("n_base")).alias("avg_base_fare"), mean_total.alias("avg_total_fare"),
            F.sum("rows").cast("bigint").alias("booking_count")]),
        "kpi_seasonal_variation": rollup(["season", "is_peak_season"], [
            mean_total.alias("avg_fare"), F.sum("rows").cast("bigint").alias("booking_count")]),
        "kpi_popular_routes": rollup(["source", "destination"], [
            F.sum("rows").cast("bigint").alias("booking_count"), mean_total.alias("avg_fare")]),
    }
    paths = publish(facts.sparkSession, kpi_dir, tables)
    grain.unpersist()
    return paths


def refresh_kpi_tables(spark: SparkSession, data_dir: str, kpi_dir: str | None = None) -> DataFrame:
    """Overwrite the three KPI tables from the whole fact table; returns them stacked."""
    target = kpi_dir or work_dir(spark, "kpis")
    paths = refresh_kpis(read_table(spark, data_dir, FARE_FACTS), target)
    return stack_kpis(*(spark.read.parquet(paths[name]) for name in KPI_TABLES))


def retrain(facts: DataFrame, model_path: str) -> DataFrame:
    """Fit the fare model on the training side, save it (overwriting), report hold-out errors.

    One row: ``train_rows``, ``test_rows``, ``mae`` of the model and
    ``baseline_mae`` of predicting the training mean, both on held-out rows.
    """
    complete = M.complete_cases(facts)
    model = M.fit_fare_model(complete)
    M.save_model(model, model_path)
    return evaluate(model, complete)


def evaluate(model, complete: DataFrame) -> DataFrame:
    """Hold-out error of a fitted model next to the training-mean baseline."""
    train, test = M.split(complete)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(M.TARGET).alias("mean")).first()
    scored = M.predict(model, test)
    return scored.agg(
        F.lit(stats["n"]).cast("bigint").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        M.mean_absolute_error().alias("mae"),
        F.avg(F.abs(F.col(M.TARGET) - F.lit(stats["mean"]))).alias("baseline_mae"),
    )


def retrain_fare_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Retrain the fare forest on the fact table, save it and report its hold-out error."""
    target = model_path or work_dir(spark, "fare_model")
    facts = read_table(spark, data_dir, FARE_FACTS)
    return retrain(facts, target)


def train_fare_quote_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save a model that quotes total fares from trip details alone, and report its hold-out error."""
    complete = quotable_cases(read_table(spark, data_dir, FARE_FACTS))
    model = fit_quote_model(complete)
    M.save_model(model, model_path or work_dir(spark, "quote_model"))
    return evaluate(model, complete)


def lines_of_days(records: DataFrame, files: DataFrame, days) -> DataFrame:
    """Landed lines whose file landed on one of ``days`` (dates), with ``landing_day``.

    Spark broadcasts the day's few files by their size; the lines are then never shuffled.
    """
    chosen = files.select("file_id", F.to_date("landed_at").alias("landing_day")).where(
        F.col("landing_day").isin(list(days))
    )
    return records.join(chosen, "file_id")


@dataclass
class DailyResult:
    """Outcome of one daily run."""

    day: _dt.date
    lines_read: int
    quality_score: float | None
    passed: bool
    fact_rows_appended: int


def run_daily(spark: SparkSession, records: DataFrame, files: DataFrame, day: _dt.date, workspace: str,
              fact_path: str, as_of: str | _dt.datetime | None = None,
              history: DataFrame | None = None) -> DailyResult:
    """One day end to end: ingest the day's files to staging, validate, and only on a
    passing gate append facts, refresh the KPI tables and retrain the model.

    ``fact_path`` receives the day's fact rows (partition ``batch_id``, so a
    rerun of the day replaces them). ``history`` holds facts loaded before,
    read-only; KPIs and the model cover both. A day that fails, as one without
    lines does, adds no facts and loses those of earlier runs; KPIs and model
    then wait for the next day that passes.
    """
    raw = lines_of_days(records, files, [day]).select(*records.columns)
    staging_path = f"{workspace}/staging"
    ingest = ingest_lines(raw, staging_path, as_of)
    staged = spark.read.parquet(staging_path)
    batch_id = day.strftime("%Y%m%d")
    typed = type_extras(staged.drop("file_id", "line_no", "received_at"))
    try:
        verdict = validate_staging(staged, raise_on_failure=False)
        score, passed = verdict.report.first()["quality_score"], verdict.passed
    except QL.EmptyTableError:
        score, passed = None, False
    if not passed:
        if batch_id in partition_values(spark, fact_path, "batch_id"):
            empty_partition(build_fact(typed, as_of), fact_path, "batch_id", batch_id)
        return DailyResult(day, ingest.rows_read, score, False, 0)
    appended = append_facts(typed, fact_path, as_of, batch_id=batch_id)
    facts = read_partitioned(spark, fact_path)
    if history is not None:
        facts = history.unionByName(facts, allowMissingColumns=True)
    refresh_kpis(facts, f"{workspace}/kpis")
    retrain(facts, f"{workspace}/model")
    return DailyResult(day, ingest.rows_read, score, True, appended)


def run_daily_batch(spark: SparkSession, data_dir: str, day: _dt.date | None = None,
                    as_of: str = REPORT_AS_OF, fact_path: str | None = None) -> DataFrame:
    """Run one landing day end to end on top of the given fact table.

    Without ``day`` the latest landing day is run. New facts go to ``fact_path``,
    which accumulates over the days run with it; the KPIs and the model cover
    it together with the given fact table. Of a day found in both, only the
    rows at ``fact_path`` count.
    """
    files = read_table(spark, data_dir, LANDING_FILES)
    records = read_table(spark, data_dir, FARE_RECORDS)
    if day is None:
        day = files.agg(F.max(F.to_date("landed_at"))).first()[0]
    workspace = work_dir(spark, "daily")
    fact_path = fact_path or f"{workspace}/fare_facts"
    own = {day.strftime("%Y%m%d"), *partition_values(spark, fact_path, "batch_id")}
    history = read_table(spark, data_dir, FARE_FACTS).where(~F.col("batch_id").isin(*own))
    result = run_daily(spark, records, files, day, workspace, fact_path, as_of, history)
    return spark.createDataFrame(
        [(result.day, result.lines_read, result.quality_score, result.passed, result.fact_rows_appended)],
        "day date, lines_read bigint, quality_score double, passed boolean, fact_rows_appended bigint",
    )


def load_days(spark: SparkSession, records: DataFrame, files: DataFrame, days, fact_path: str,
              as_of: str | _dt.datetime | None = None, staging_path: str | None = None) -> int:
    """Build the fact rows of the given landing days (gate not applied) and replace
    those days' partitions of the fact table; ``batch_id`` is the day as YYYYMMDD.

    As in the daily job, the days' lines are cleaned into a staging table
    first and the facts built from it, so the parsing runs once per line.
    Rerunning a day replaces its earlier rows, so repeats change nothing.
    """
    staging = staging_path or f"{fact_path.rstrip('/')}_staging"
    lines = lines_of_days(spread(records), files, sorted(set(days)))
    cleaned = clean_fare_lines(lines, as_of).withColumn("batch_id", F.date_format("landing_day", "yyyyMMdd"))
    overwrite_table(cleaned.drop("landing_day", "file_id", "line_no", "received_at"), staging)
    facts = build_fact(type_extras(spark.read.parquet(staging)), as_of)
    return replace_batches(facts, [d.strftime("%Y%m%d") for d in days], fact_path)


def reload_batch_idempotent(spark: SparkSession, data_dir: str, runs=None, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Load landing days into a fresh fact table, rerunning some: each batch appears once.

    ``runs`` is a list of runs, each a list of days, applied in order. By
    default every landing day is loaded in one run and then the first and
    last days are run again, as after a stop and restart.
    """
    files = read_table(spark, data_dir, LANDING_FILES)
    records = read_table(spark, data_dir, FARE_RECORDS)
    if runs is None:
        days = [r[0] for r in files.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
        runs = [days, [days[0], days[-1]]] if days else []
    fact_path = work_dir(spark, "fare_facts_by_day")
    for run in runs:
        load_days(spark, records, files, run, fact_path, as_of)
    facts = read_partitioned(spark, fact_path)
    return facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("total_fare").alias("total_fare_sum")
    )


def staging_round_trip(spark: SparkSession, data_dir: str, table_name: str = "fare_staging_copy",
                       location: str | None = None) -> DataFrame:
    """Overwrite a catalog table with the staging rows (twice), then read it back whole.

    NaN fares are stored as null. The table is external, at ``location``
    below the checkpoint folder, so it lives on shared storage.
    """
    target = location or work_dir(spark, table_name)
    staged = fares_without_nan(read_table(spark, data_dir, FARE_STAGING))
    for _ in range(2):
        staged.write.mode("overwrite").option("path", target).saveAsTable(table_name)
    return spark.table(table_name)

