"""Plans over the landing manifest: header names, collisions, line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.headers import header_collisions, header_fields
from faresight.sources.tables import FARE_RECORDS, LANDING_FILES, read_table


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and header field: position, raw name and cleaned name."""
    return header_fields(read_table(spark, data_dir, LANDING_FILES))


def detect_header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose header fields clean to the same name more than once."""
    return header_collisions(read_table(spark, data_dir, LANDING_FILES))


def line_counts(records: DataFrame) -> DataFrame:
    """Per file: ``received_lines`` (repeats included) and ``distinct_lines``.

    Counted in two partial aggregations (per file and line, then per file),
    so even a file with a large share of all lines spreads over many tasks.
    """
    per_line = records.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("file_id").agg(
        F.sum("copies").cast("bigint").alias("received_lines"),
        F.count("line_no").alias("distinct_lines"),
    )


def reconcile_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: declared line count against lines received, with a status."""
    files = read_table(spark, data_dir, LANDING_FILES).select("file_id", "file_name", "declared_rows")
    counts = line_counts(read_table(spark, data_dir, FARE_RECORDS).select("file_id", "line_no"))
    joined = files.join(counts, "file_id", "left").fillna(0, ["received_lines", "distinct_lines"])
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("distinct_lines"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("file_id", "file_name", "declared_rows", "received_lines", "distinct_lines", status.alias("status"))


RECONCILE_LANDING_MANIFEST_SQL = (
    "SELECT f.file_id, f.file_name, f.declared_rows, coalesce(c.received_lines, 0)::BIGINT AS received_lines, "
    "coalesce(c.distinct_lines, 0)::BIGINT AS distinct_lines, CASE WHEN f.declared_rows IS NULL THEN 'undeclared' "
    "WHEN f.declared_rows = coalesce(c.distinct_lines, 0) THEN 'match' ELSE 'mismatch' END AS status "
    "FROM landing_files f LEFT JOIN (SELECT file_id, count(*) AS received_lines, count(DISTINCT line_no) AS distinct_lines "
    "FROM fare_records GROUP BY file_id) c USING (file_id)"
)
