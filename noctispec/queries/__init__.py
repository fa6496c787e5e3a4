"""Predefined queries over a study directory. Each takes ``(spark, study)`` and returns a DataFrame.

``study`` contains the tables described in ``sources.study``. A query that runs a job writes the job's
output to a new directory under ``spark.checkpoint.dir``. The ``.sql`` files next to these modules are
independent DuckDB reference implementations of some queries, and the tests compare the results.
"""
