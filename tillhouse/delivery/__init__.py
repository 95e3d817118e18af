"""Delivery time and order backlog analytics."""
