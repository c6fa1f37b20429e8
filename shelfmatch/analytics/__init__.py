"""Market, catalog and match quality metrics."""
