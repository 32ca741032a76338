"""Evaluation queries for registered model versions."""
