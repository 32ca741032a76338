"""Queries for batch scoring, prediction requests and scoring messages."""
