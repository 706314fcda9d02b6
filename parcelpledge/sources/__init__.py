"""Readers and writers for Parquet, CSV, JSON, JDBC and the catalog."""
