"""The silver layer: SCD Type 2 history of every source row, and the datasets derived from it."""
