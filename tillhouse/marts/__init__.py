"""The gold layer: reporting tables built from the current records in the history tables."""
