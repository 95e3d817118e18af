"""A retail lakehouse on Spark: dated raw snapshots, change history, data quality rules, marts and analytics."""
