"""Readers for Parquet, CSV, SQL databases and JSON APIs."""
