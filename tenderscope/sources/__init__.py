"""Readers of the award exports and load history, and Parquet sinks."""
