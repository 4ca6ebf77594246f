"""Sinks: message topics, Parquet tables, JSON document stores and JDBC tables."""
