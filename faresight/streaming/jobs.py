"""Streaming jobs over landed lines, staged bookings and fact rows.

Each job reads its table as a stream of files, keeps its progress and any
aggregation state in a checkpoint folder, and writes through an
exactly-once sink (see :mod:`faresight.streaming.sinks`). Running a job
again with the same output folder resumes from the checkpoint: nothing is
lost or repeated, whatever pieces the input arrived in. The ``run_*``
functions take explicit paths; the functions named like the jobs run them
over a data folder and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import DUPLICATE_KEY
from faresight.operators import kpis as K
from faresight.operators import quality as QL
from faresight.operators.cleaning import clean_fare_lines
from faresight.operators.enrich import build_fact
from faresight.plans import REPORT_AS_OF
from faresight.plans.cleaning import STAGED_LINE_COLUMNS
from faresight.plans.facts import STAGING_COLUMNS
from faresight.runtime import path_exists, work_dir
from faresight.sources.tables import FARE_FACTS, FARE_RECORDS, FARE_STAGING, LANDING_FILES, stream_table, table_path
from faresight.streaming.sinks import UpdateLog, append_files, batch_time, finish, publish_complete, read_published

# A line is late when it reaches the landing zone more than this after its file.
LATE_AFTER = "INTERVAL 24 HOURS"
WATERMARK_DELAY = "2 hours"


def _read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def run_clean_to_staging(spark: SparkSession, records_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Clean landed lines as they arrive and append them to staging, stamped per piece."""
    lines = stream_table(spark, records_path, max_files)
    cleaned = clean_fare_lines(lines, REPORT_AS_OF).withColumn("created_at", batch_time())
    finish(append_files(cleaned.select(*STAGED_LINE_COLUMNS), f"{out}/staging", f"{out}/_checkpoint"))
    return _read_back(spark, f"{out}/staging", cleaned.select(*STAGED_LINE_COLUMNS).schema)


def stream_clean_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows written by the streaming clean of all landed lines."""
    return run_clean_to_staging(spark, table_path(data_dir, FARE_RECORDS), work_dir(spark, "stream_staging"))


def run_fact_append(spark: SparkSession, staging_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Filter and season-label staged bookings as they arrive and append them to the fact table."""
    staged = stream_table(spark, staging_path, max_files).select(*STAGING_COLUMNS)
    facts = build_fact(staged, REPORT_AS_OF).withColumn("processed_at", batch_time())
    finish(append_files(facts, f"{out}/fare_facts", f"{out}/_checkpoint"))
    return _read_back(spark, f"{out}/fare_facts", facts.schema)


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows appended by the streaming fact build over all staged bookings."""
    return run_fact_append(spark, table_path(data_dir, FARE_STAGING), work_dir(spark, "stream_facts"))


def run_complete_kpi(spark: SparkSession, facts_path: str, out: str, kpi, max_files: int | None = None) -> DataFrame:
    """Keep a small KPI current over streaming fact rows; the full table is published per piece."""
    agg = kpi(stream_table(spark, facts_path, max_files))
    finish(publish_complete(agg, f"{out}/kpi", f"{out}/_checkpoint"))
    return read_published(spark, f"{out}/kpi", agg.schema)


def stream_airline_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline KPI kept current while fact rows stream in."""
    return run_complete_kpi(spark, table_path(data_dir, FARE_FACTS), work_dir(spark, "stream_airline_kpi"), K.airline_kpi)


def stream_route_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route KPI kept current while fact rows stream in."""
    return run_complete_kpi(spark, table_path(data_dir, FARE_FACTS), work_dir(spark, "stream_route_kpi"), K.route_kpi)


def run_quality_counters(spark: SparkSession, records_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Running quality report over cleaned landed lines, current after every piece.

    One streaming query counts rows and issues per duplicate-key tuple (nulls
    equal), so counters and duplicates always describe the same lines; the
    report sums the latest counts of all tuples.
    """
    tuples = QL.tuple_counts(clean_fare_lines(stream_table(spark, records_path, max_files), REPORT_AS_OF))
    log = UpdateLog(f"{out}/tuples", DUPLICATE_KEY)
    finish(log.start(tuples, f"{out}/_checkpoint"))
    return QL.report_from_tuples(log.current(spark, tuples.schema))


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running quality report over all landed lines."""
    return run_quality_counters(spark, table_path(data_dir, FARE_RECORDS), work_dir(spark, "stream_quality"))


def run_daily_landing_volume(spark: SparkSession, records_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Lines and distinct files per arrival day; late lines count in their own day."""
    lines = stream_table(spark, records_path, max_files).select("file_id", F.to_date("received_at").alias("day"))
    per_file = lines.groupBy("day", "file_id").agg(F.count(F.lit(1)).alias("lines"))
    log = UpdateLog(f"{out}/per_file", ["day", "file_id"])
    finish(log.start(per_file, f"{out}/_checkpoint"))
    current = log.current(spark, per_file.schema)
    return current.groupBy("day").agg(F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files"))


def stream_daily_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines and files per arrival day."""
    return run_daily_landing_volume(spark, table_path(data_dir, FARE_RECORDS), work_dir(spark, "stream_volume"))


DAILY_LANDING_VOLUME_SQL = (
    "SELECT CAST(received_at AS DATE) AS day, count(*) AS lines, count(DISTINCT file_id) AS files "
    "FROM fare_records GROUP BY 1"
)


def _with_file(spark: SparkSession, lines: DataFrame, files_path: str, cols, how: str) -> DataFrame:
    """Stream-static join of lines with their file's manifest columns (size-checked broadcast)."""
    files = spark.read.parquet(files_path).select("file_id", *cols)
    return lines.join(files, "file_id", how)


def run_late_record_split(spark: SparkSession, records_path: str, files_path: str, out: str,
                          max_files: int | None = None) -> DataFrame:
    """Write lines arriving more than a day after their file landed to ``late``, the rest
    to ``on_time``; lines of unknown files are late. Returns per-file line counts."""
    lines = stream_table(spark, records_path, max_files)
    joined = _with_file(spark, lines, files_path, ["landed_at"], "left")
    late = F.col("landed_at").isNull() | (F.col("received_at") > F.col("landed_at") + F.expr(LATE_AFTER))
    flagged = joined.withColumn("late", late)

    def split(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        batch.where(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{out}/late/epoch={epoch_id}")
        batch.where(~F.col("late")).drop("late").write.mode("overwrite").parquet(f"{out}/on_time/epoch={epoch_id}")
        batch.unpersist()

    query = (flagged.writeStream.foreachBatch(split).option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    finish(query)
    schema = flagged.drop("late").schema
    late_rows = _read_back(spark, f"{out}/late", schema).select("file_id", F.lit(True).alias("late"))
    on_time = _read_back(spark, f"{out}/on_time", schema).select("file_id", F.lit(False).alias("late"))
    return late_rows.unionByName(on_time).groupBy("file_id").agg(
        F.count_if(~F.col("late")).alias("on_time_lines"), F.count_if(F.col("late")).alias("late_lines")
    )


LATE_RECORD_SPLIT_SQL = (
    "SELECT r.file_id, count_if(NOT (f.landed_at IS NULL OR r.received_at > f.landed_at + INTERVAL 24 HOURS)) "
    "AS on_time_lines, count_if(f.landed_at IS NULL OR r.received_at > f.landed_at + INTERVAL 24 HOURS) AS late_lines "
    "FROM fare_records r LEFT JOIN landing_files f USING (file_id) GROUP BY r.file_id"
)


def stream_late_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, lines on time and late."""
    return run_late_record_split(
        spark, table_path(data_dir, FARE_RECORDS), table_path(data_dir, LANDING_FILES), work_dir(spark, "stream_late")
    )


def run_dedupe_lines(spark: SparkSession, records_path: str, files_path: str, out: str,
                     max_files: int | None = None) -> DataFrame:
    """One row per (file name, line number): first arrival and copies, resends included.

    Lines of unknown files are dropped. Dedup state is kept per identity in
    the checkpoint's state store.
    """
    lines = _with_file(spark, stream_table(spark, records_path, max_files), files_path, ["file_name"], "inner")
    ids = lines.groupBy("file_name", "line_no").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies")
    )
    log = UpdateLog(f"{out}/lines", ["file_name", "line_no"])
    finish(log.start(ids, f"{out}/_checkpoint"))
    return log.current(spark, ids.schema)


DEDUPE_LINES_SQL = (
    "SELECT f.file_name, r.line_no, min(r.received_at) AS first_received_at, count(*) AS copies "
    "FROM fare_records r JOIN landing_files f USING (file_id) GROUP BY f.file_name, r.line_no"
)


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival and copies of every landed line identity."""
    return run_dedupe_lines(
        spark, table_path(data_dir, FARE_RECORDS), table_path(data_dir, LANDING_FILES), work_dir(spark, "stream_dedupe")
    )


def run_hourly_fares(spark: SparkSession, records_path: str, out: str, max_files: int | None = None,
                     delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bookings and mean fares per arrival hour; lines later than the watermark are dropped."""
    cleaned = clean_fare_lines(stream_table(spark, records_path, max_files), REPORT_AS_OF)
    # Event time must be a zoned timestamp: wall-clock values count as UTC, whatever the session zone.
    as_utc = F.concat(F.col("received_at").cast("string"), F.lit("+00:00")).cast("timestamp")

    def wall_clock(instant: str):
        return F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({instant}))")

    hourly = (
        cleaned.withColumn("event_time", as_utc)
        .withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.avg("total_fare").alias("avg_total_fare"),
             F.avg("base_fare").alias("avg_base_fare"))
        .select(wall_clock("w.start").alias("hour_start"),
                wall_clock("w.end").alias("hour_end"),
                "bookings", "avg_total_fare", "avg_base_fare")
    )
    log = UpdateLog(f"{out}/hourly", ["hour_start", "hour_end"])
    finish(log.start(hourly, f"{out}/_checkpoint"))
    return log.current(spark, hourly.schema)


def stream_hourly_fares_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bookings and mean fares by arrival time with a two-hour watermark."""
    return run_hourly_fares(spark, table_path(data_dir, FARE_RECORDS), work_dir(spark, "stream_hourly"))
