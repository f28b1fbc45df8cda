"""Scalar SQL expression helpers.

Each helper takes and returns Spark SQL expression strings, for use in ``selectExpr``,
``where`` or ``pyspark.sql.functions.expr``. All expressions run inside the JVM and are
independent of the session time zone.
"""
