"""Daily pipelines that orchestrate the lakehouse layers."""
