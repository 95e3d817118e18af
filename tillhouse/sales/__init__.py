"""Revenue, margin and discount analyses."""
