"""Parquet storage with safe overwrites and catalog registration."""
