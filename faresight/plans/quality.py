"""Plans that profile and score the staging table and the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import quality as QL
from faresight.operators.screening import screen_fares
from faresight.plans import REPORT_AS_OF
from faresight.plans.cleaning import INGEST_RAW_TO_STAGING_SQL, cleaned_lines
from faresight.plans.jobs import validate_staging
from faresight.runtime import work_dir
from faresight.sources.sinks import overwrite_table
from faresight.sources.tables import FARE_FACTS, FARE_STAGING, LANDING_FILES, read_table


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FARE_STAGING)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen-metric quality report of the staging table, one row."""
    return QL.quality_report(_staging(spark, data_dir))


def report_sql(source: str, by: str = "") -> str:
    """DuckDB text of the quality report over ``source``, optionally grouped ``by`` a column."""
    nb, nt = "(base_fare IS NULL OR isnan(base_fare))", "(total_fare IS NULL OR isnan(total_fare))"
    inconsistent = ("(NOT (base_fare IS NULL OR isnan(base_fare) OR tax_and_surcharge IS NULL OR isnan(tax_and_surcharge) "
                    "OR total_fare IS NULL OR isnan(total_fare)) AND abs(total_fare - (base_fare + tax_and_surcharge)) > 0.01)")
    flags = {
        "null_airlines": "(airline IS NULL OR airline = '')", "null_source": "(source IS NULL OR source = '')",
        "null_destination": "(destination IS NULL OR destination = '')", "null_base_fare": nb,
        "null_total_fare": nt, "negative_base_fare": "(base_fare < 0 AND NOT isnan(base_fare))",
        "negative_tax": "(tax_and_surcharge < 0 AND NOT isnan(tax_and_surcharge))",
        "negative_total_fare": "(total_fare < 0 AND NOT isnan(total_fare))", "inconsistent_totals": inconsistent,
    }
    key = f"{by + ', ' if by else ''}airline, source, destination, base_fare, total_fare"
    counts = ", ".join(f"count_if({v}) AS {k}" for k, v in flags.items())
    sums = ", ".join(f"sum({k})::BIGINT AS {k}" for k in flags)
    issues = " + ".join(flags)
    group = f"GROUP BY {by}" if by else ""
    sel_by = f"{by}, " if by else ""
    return (
        f"WITH t AS (SELECT {key}, count(*) AS n, {counts} FROM ({source}) GROUP BY {key}), "
        f"a AS (SELECT {sel_by}{sums}, sum(n - 1)::BIGINT AS duplicates, sum(n)::BIGINT AS total_rows FROM t {group}) "
        f"SELECT {sel_by}{', '.join(flags)}, duplicates, total_rows, (total_rows - ({issues}))::BIGINT AS valid_rows, "
        f"(total_rows - ({issues}))::DOUBLE / total_rows * 100 AS quality_score FROM a"
    )


QUALITY_REPORT_SQL = report_sql("SELECT * FROM fare_staging")

STREAM_QUALITY_COUNTERS_SQL = report_sql(INGEST_RAW_TO_STAGING_SQL)

VALIDATE_STAGING_QUALITY_SQL = f"SELECT *, quality_score >= 90 AS passed FROM ({QUALITY_REPORT_SQL})"


def validate_staging_quality(spark: SparkSession, data_dir: str, raise_on_failure: bool = True,
                             results_dir: str | None = None) -> DataFrame:
    """The validation job's verdict on the staging table (see :func:`faresight.plans.jobs.validate_staging`).

    The report, fare profile and top lists are stored as tables in
    ``results_dir``, also when the score is too low.
    """
    staged = _staging(spark, data_dir)
    result = validate_staging(staged, raise_on_failure=False)
    target = results_dir or work_dir(spark, "validation")
    for name in ("report", "profile", "top_airlines", "top_routes"):
        overwrite_table(getattr(result, name), f"{target}/{name}")
    if raise_on_failure:
        QL.enforce_gate(result.report.first())
    return result.report


def quality_gate(spark: SparkSession, data_dir: str, threshold: float = QL.DEFAULT_THRESHOLD,
                 raise_on_failure: bool = True) -> DataFrame:
    """Score, threshold and pass flag; an empty table or, by default, too low a score raises."""
    staged = _staging(spark, data_dir)
    QL.require_rows(staged)
    verdict = QL.gate_verdict(QL.quality_report(staged), threshold)
    row = verdict.first()
    if raise_on_failure:
        QL.enforce_gate(row, threshold)
    return spark.createDataFrame([row], verdict.schema)


QUALITY_GATE_SQL = f"SELECT quality_score, 90.0::DOUBLE AS threshold, quality_score >= 90 AS passed FROM ({QUALITY_REPORT_SQL})"


def require_nonempty(spark: SparkSession, data_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Row count of the staging table and whether it has rows; by default an empty table raises."""
    staged = _staging(spark, data_dir)
    if raise_on_failure:
        QL.require_rows(staged)
    return QL.nonempty_verdict(staged)


REQUIRE_NONEMPTY_SQL = "SELECT count(*) AS total_rows, count(*) > 0 AS nonempty FROM fare_staging"


def require_columns(spark: SparkSession, data_dir: str, raise_on_failure: bool = True) -> DataFrame:
    """Which of the six required columns the staging table has; by default an absent one raises."""
    staged = _staging(spark, data_dir)
    if raise_on_failure:
        QL.require_columns(staged)
    return QL.columns_verdict(staged)


def blank_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-empty counts and percentages of the three keys."""
    return QL.blank_key_counts(_staging(spark, data_dir))


BLANK_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS column_name, count_if({k} IS NULL OR {k} = '')::BIGINT AS blank, "
    f"count_if({k} IS NULL OR {k} = '')::DOUBLE / count(*) * 100 AS pct FROM fare_staging"
    for k in ("airline", "source", "destination")
)


def null_fare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-NaN counts and percentages of base and total fares."""
    return QL.null_fare_counts(_staging(spark, data_dir))


NULL_FARE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL OR isnan({c}))::BIGINT AS nulls, "
    f"count_if({c} IS NULL OR isnan({c}))::DOUBLE / count(*) * 100 AS pct FROM fare_staging"
    for c in ("base_fare", "total_fare")
)


def negative_fare_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of negative base, tax and total fares."""
    return QL.negative_fare_counts(_staging(spark, data_dir))


NEGATIVE_FARE_COUNTS_SQL = (
    "SELECT count_if(base_fare < 0)::BIGINT AS negative_base_fare, count_if(tax_and_surcharge < 0)::BIGINT AS negative_tax, "
    "count_if(total_fare < 0)::BIGINT AS negative_total_fare FROM fare_staging"
)


def inconsistent_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings whose total is off base + tax by more than one hundredth."""
    return QL.inconsistent_total_count(_staging(spark, data_dir))


INCONSISTENT_TOTAL_COUNT_SQL = (
    "SELECT count_if(abs(total_fare - (base_fare + tax_and_surcharge)) > 0.01)::BIGINT AS inconsistent_totals, "
    "count(*)::BIGINT AS checked_rows FROM fare_staging WHERE base_fare IS NOT NULL AND NOT isnan(base_fare) "
    "AND tax_and_surcharge IS NOT NULL AND NOT isnan(tax_and_surcharge) AND total_fare IS NOT NULL AND NOT isnan(total_fare)"
)


def describe_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of the three fares."""
    return QL.describe_fares(_staging(spark, data_dir), exact=True)


def describe_fares_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the three fares with approximate quartiles."""
    return QL.describe_fares(_staging(spark, data_dir), exact=False)


DESCRIBE_FARES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, "
    "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM fare_staging)"
    for c in ("base_fare", "tax_and_surcharge", "total_fare")
)


def duplicate_booking_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier row on airline, route, base and total fare."""
    return QL.duplicate_count(_staging(spark, data_dir))


DUPLICATE_BOOKING_COUNT_SQL = (
    "SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicates FROM (SELECT count(*) AS n FROM fare_staging "
    "GROUP BY airline, source, destination, base_fare, total_fare)"
)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated booking tuple with its number of occurrences."""
    return QL.duplicate_groups(_staging(spark, data_dir))


DUPLICATE_GROUPS_SQL = (
    "SELECT airline, source, destination, base_fare, total_fare, count(*) AS occurrences FROM fare_staging "
    "GROUP BY airline, source, destination, base_fare, total_fare HAVING count(*) > 1"
)


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with most staged bookings."""
    return QL.top_values(_staging(spark, data_dir), ["airline"], 10)


TOP_AIRLINES_SQL = (
    "SELECT (row_number() OVER (ORDER BY bookings DESC, airline))::INT AS rank, airline, bookings FROM "
    "(SELECT airline, count(*) AS bookings FROM fare_staging WHERE airline IS NOT NULL GROUP BY airline) "
    "ORDER BY bookings DESC, airline LIMIT 10"
)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directed routes with most staged bookings."""
    return QL.top_values(_staging(spark, data_dir), ["source", "destination"], 10)


TOP_ROUTES_SQL = (
    "SELECT (row_number() OVER (ORDER BY bookings DESC, source, destination))::INT AS rank, source, destination, bookings "
    "FROM (SELECT source, destination, count(*) AS bookings FROM fare_staging WHERE source IS NOT NULL "
    "AND destination IS NOT NULL GROUP BY source, destination) ORDER BY bookings DESC, source, destination LIMIT 10"
)


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report per landed file over its cleaned lines, with a pass flag."""
    return QL.with_gate(QL.quality_report(cleaned_lines(spark, data_dir), by=["file_id"]))


QUALITY_BY_FILE_SQL = f"SELECT *, quality_score >= 90 AS passed FROM ({report_sql(INGEST_RAW_TO_STAGING_SQL, 'file_id')})"


def _lines_with_file(spark: SparkSession, data_dir: str, *file_cols) -> DataFrame:
    """Cleaned lines joined to their file's manifest columns; unknown files drop out."""
    files = read_table(spark, data_dir, LANDING_FILES).select("file_id", *file_cols)
    return cleaned_lines(spark, data_dir).join(files, "file_id")


def quality_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report per sender over all of its cleaned lines, with a pass flag."""
    lines = _lines_with_file(spark, data_dir, "supplier")
    return QL.with_gate(QL.quality_report(lines, by=["supplier"]))


QUALITY_BY_SUPPLIER_SQL = (
    "SELECT *, quality_score >= 90 AS passed FROM ("
    + report_sql(f"SELECT l.*, f.supplier FROM ({INGEST_RAW_TO_STAGING_SQL}) l JOIN landing_files f USING (file_id)", "supplier")
    + ")"
)


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, valid rows and score per day the files landed, with a pass flag."""
    lines = _lines_with_file(spark, data_dir, "landed_at").withColumn("day", F.to_date("landed_at"))
    report = QL.with_gate(QL.quality_report(lines, by=["day"]))
    return report.select("day", "total_rows", "valid_rows", "quality_score", "passed")


QUALITY_DAILY_TREND_SQL = (
    "SELECT day, total_rows, valid_rows, quality_score, quality_score >= 90 AS passed FROM ("
    + report_sql(f"SELECT l.*, CAST(f.landed_at AS DATE) AS day FROM ({INGEST_RAW_TO_STAGING_SQL}) l "
                 "JOIN landing_files f USING (file_id)", "day")
    + ")"
)


def flag_record_issues(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Per cleaned landed line, the issues it carries; lines with issues go to a quarantine folder.

    The quarantine holds the flagged lines in full; the result lists the issues of every line.
    """
    lines = work_dir(spark, "cleaned_lines")
    # Written once: a filter on computed lines would clean every line again to test it.
    cleaned_lines(spark, data_dir, REPORT_AS_OF).write.parquet(lines)
    flagged = QL.row_issues(spark.read.parquet(lines))
    overwrite_table(flagged.where(F.col("issue_count") > 0), quarantine_dir or work_dir(spark, "record_issues"))
    return flagged.select("file_id", "line_no", "issues", "issue_count")


def screen_staged_fares(spark: SparkSession, data_dir: str, min_history: int = 20) -> DataFrame:
    """Every staged fare next to what its route and cabin usually cost in the fact history."""
    return screen_fares(_staging(spark, data_dir), read_table(spark, data_dir, FARE_FACTS), min_history)


SCREEN_STAGED_FARES_SQL = """
WITH history AS (
    SELECT source, destination, travel_class, count(*) AS n, quantile_cont(total_fare, 0.25) AS q1, quantile_cont(total_fare, 0.75) AS q3
    FROM fare_facts GROUP BY ALL),
judged AS (
    SELECT s.airline, s.source, s.destination, s.travel_class, CASE WHEN NOT isnan(s.total_fare) THEN s.total_fare END AS total_fare,
        coalesce(n, 0) AS history_rows, CASE WHEN n >= 20 THEN q1 - 1.5 * (q3 - q1) END AS low_limit,
        CASE WHEN n >= 20 THEN q3 + 1.5 * (q3 - q1) END AS high_limit
    FROM fare_staging s LEFT JOIN history h ON s.source = h.source AND s.destination = h.destination AND s.travel_class = h.travel_class)
SELECT *, CASE WHEN low_limit IS NULL OR total_fare IS NULL THEN 'unjudged' WHEN total_fare < low_limit - 0.001 THEN 'low'
    WHEN total_fare > high_limit + 0.001 THEN 'high' ELSE 'usual' END AS verdict FROM judged
"""
