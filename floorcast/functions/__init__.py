"""Scalar functions that take and return Spark SQL expression strings.

Expression strings compose like a `Column` and also work inside `spark.sql`. They need one JVM call
per output column rather than one per operator, which matters for tables with sixty columns. All
functions expand to built-ins, return null for invalid input and behave the same with ANSI mode on
or off.
"""
