"""Data sources and sinks: statement files, Parquet tables and databases."""
