"""Predefined queries. Each takes a Spark session and the directory of landed Parquet tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the
output path, call the job in :mod:`natalink.plans` or :mod:`natalink.streaming` instead.
"""
