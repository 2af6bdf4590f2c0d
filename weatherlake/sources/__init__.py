"""Data sources and sinks: Parquet tables, landing directories and the store."""
