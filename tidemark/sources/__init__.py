"""Readers and writers: Parquet tables, partitioned logs, JDBC, change topics."""
