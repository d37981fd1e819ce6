"""Readers and writers for metering tables: Parquet tables and database copy text."""
