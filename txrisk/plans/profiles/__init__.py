"""Data profiling queries for the transactions and the feature table."""
