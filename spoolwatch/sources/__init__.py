"""Data sources and sinks: text files, topics, Parquet tables and shared working storage."""
