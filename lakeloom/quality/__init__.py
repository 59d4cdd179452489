"""Data quality checks for source data, rows dropped during ingestion, and merge results."""
