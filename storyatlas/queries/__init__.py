"""Built-in queries. Each takes a Spark session and a folder of Parquet tables and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``; use the jobs in
:mod:`storyatlas.plans` and :mod:`storyatlas.streaming` to choose the destination.
"""
