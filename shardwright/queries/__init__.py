"""Predefined queries that run the jobs and reports on a directory of Parquet tables.

Each query takes a SparkSession and that directory and returns a DataFrame; see
:mod:`~shardwright.queries.tables` for the schemas. Queries that write files also take an ``output``
location, which defaults to a new directory under ``spark.checkpoint.dir``. Unlike the jobs, they
read the files back, so their results reflect what was actually written. The ``*_SQL`` constants are
DuckDB queries that define the expected results.
"""
