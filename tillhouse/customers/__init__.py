"""Customer analytics: ranking, retention and identity resolution."""
