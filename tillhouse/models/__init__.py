"""Predictive models trained on sales history, each evaluated against a simple baseline."""
