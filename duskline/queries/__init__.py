"""Predefined queries that run each job against a directory of input tables.

Each query takes ``(spark, data_dir)``, returns a DataFrame and serves as a usage example for its job.
Queries that write use a new directory under ``spark.checkpoint.dir`` and return the data read back from it,
so the input is never modified. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL,
which the tests use as the reference implementation.
"""
