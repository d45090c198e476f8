"""Predefined reports and job runs over a folder of Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. A query that runs a job gives it a
new path in the cluster's shared scratch folder. Each ``*_sql`` module provides independent
reference implementations in DuckDB SQL, which the tests compare against.
"""
