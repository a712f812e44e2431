"""Data sources and sinks: Parquet tables, the lake, JSON pages and the remote API."""
