"""Sources and sinks: Parquet tables, raw CSV files, JDBC tables, table writes."""
