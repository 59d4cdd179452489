"""Data sources: a CSV landing zone, a database, a web service and Parquet extracts."""
