"""Data sources and sinks: Parquet directories, SQL databases and the form service."""
