"""Queries that run the streaming jobs over stored tables until all input is processed."""
