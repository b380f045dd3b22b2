"""Every job and report, exposed as a function of a SparkSession and a landing directory.

These are intended for ad hoc analysis and trial runs. Each call depends only on the landing
tables; a job that writes tables gets a new scratch warehouse, and its result is read back from
there. The `sql` directory has an independent DuckDB definition of each query with an exact result.
"""
