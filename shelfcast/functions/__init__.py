"""Builders for scalar and aggregate SQL expressions.

They take and return Spark SQL strings, so they compose with ``selectExpr``, ``where`` and ``expr``,
and a wide projection costs one call to the JVM per column instead of one per operator.
"""
