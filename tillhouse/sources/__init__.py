"""Source system readers for archived extracts and the live SQL database."""
