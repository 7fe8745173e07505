"""Table schemas, readers for Parquet, CSV and JSON, and published output tables."""
