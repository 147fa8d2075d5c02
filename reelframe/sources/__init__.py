"""Readers and writers: Parquet tables, folder trees, YAML, snapshots and JDBC."""
