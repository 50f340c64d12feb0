"""Structured Streaming jobs over raw sales lines arriving as Parquet files."""
