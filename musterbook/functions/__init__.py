"""Shared Spark SQL expressions that define each business rule in one place.

The expressions are plain strings, so they work in ``where``, ``selectExpr`` and ``spark.sql``,
and a wide projection needs only one JVM call. They use only built-in functions.
"""
