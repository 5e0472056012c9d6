"""Readers: Parquet tables with declared schemas, landed JSON files, file streams and web services."""
