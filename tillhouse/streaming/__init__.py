"""Structured Streaming jobs that process extract files as they arrive."""
