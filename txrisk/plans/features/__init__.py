"""Queries for calendar, customer and terminal features."""
