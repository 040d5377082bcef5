"""Builders for scalar Spark SQL expressions.

Every function takes and returns Spark SQL expression strings, so its result can be nested in another
expression or passed to ``selectExpr``, ``where`` or ``spark.sql``. All expressions are evaluated in the JVM.
"""
