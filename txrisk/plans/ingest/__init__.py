"""Queries for raw file ingestion, cleaning and the clean table."""
