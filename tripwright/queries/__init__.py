"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query that wraps a job writes to a new directory in the shared scratch space and returns the
job's output. Call the job directly to choose the output path.
"""
