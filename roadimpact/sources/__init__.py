"""Readers and writers: Parquet tables, CSV, JDBC, the wide sensor panel."""
