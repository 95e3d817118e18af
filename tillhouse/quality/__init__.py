"""Source data quality checks: column rules, key validation and cross-table consistency."""
