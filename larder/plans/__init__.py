"""Predefined queries and jobs over a directory of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs also take an ``output_dir``, which
defaults to a scratch directory that exists for the lifetime of the application.

Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL, used as a test reference.
"""
