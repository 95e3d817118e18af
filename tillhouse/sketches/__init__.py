"""Approximate aggregations for frequent queries, using bounded-size sketches."""
