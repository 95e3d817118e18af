"""Bronze layer: unmodified copies of every source table, stored by load date."""
