"""Data sources and sinks: raw files, tables, topics, the model registry and the metric log."""
