"""Runnable plans over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the fare tables as ``<name>.parquet`` (see
:mod:`faresight.sources.tables`). Plans that write tables (staging, facts,
KPIs, models, streaming sinks) write below the session's checkpoint
folder, in a new sub-folder per run, and return what they wrote.
Reference SQL constants beside a plan state its result for DuckDB over the
same tables registered as views under their names.
"""

# Processing time used by plans that stamp rows, so their output is repeatable.
REPORT_AS_OF = "2026-01-01 00:00:00"
