"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new scratch directory. A module's
``<module>_sql`` counterpart holds equivalent DuckDB queries for the results that can be expressed in SQL.
"""
