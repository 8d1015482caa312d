"""Readers and writers: raw source tables, the Parquet table store, CSV, JDBC."""
