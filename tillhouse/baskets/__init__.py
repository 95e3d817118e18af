"""Market basket analysis of products purchased together."""
