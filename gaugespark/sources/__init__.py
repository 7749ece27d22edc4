"""Data sources and sinks: Parquet directories, CSV files, relational databases and stored tables."""
