"""Predefined queries over a data directory, each a function `(spark, data_dir) -> DataFrame`.

A query runs operators and jobs on the directory's standard tables with the default periods and
model versions. The data directory is never modified. Job output goes to a new directory under
`spark.checkpoint.dir`; call the job directly to choose the output path.

Queries that can be expressed in plain SQL have a DuckDB reference definition in the same package.
"""
