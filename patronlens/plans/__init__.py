"""Predefined jobs.

Jobs in ``runs`` read a directory of CSV files and write a directory of reports. All other jobs,
which ``catalog`` looks up by name, take ``(spark, data_dir)`` and return a DataFrame. Those that
also write output accept an ``output_dir``, which defaults to a new directory in the shared scratch
space. The ``*_sql`` modules provide equivalent queries in plain DuckDB SQL.
"""
