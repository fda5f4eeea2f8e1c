"""Scans and sinks: Parquet tables, CSV, text, JSON documents, workbooks,
document folders, JDBC and HTTP transports."""
