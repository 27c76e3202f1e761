"""Predefined analyses. Each takes a session and a data directory (see `shelflens.sources.tables`) and returns a
DataFrame.

Analyses that run a job write its output to a new directory under ``spark.checkpoint.dir``; call the job directly to
choose the output path. Where an analysis can be expressed in SQL, a matching ``*_sql`` module provides a DuckDB
reference implementation, and the tests compare the two.
"""
