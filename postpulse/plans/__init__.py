"""Batch queries. Each takes a SparkSession and the folder holding the
tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
