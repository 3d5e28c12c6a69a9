"""Data sources and sinks: declared schemas, CSV files and versioned Parquet tables."""
