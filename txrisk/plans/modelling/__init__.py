"""Model training queries."""
