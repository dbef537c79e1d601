"""Scalar expression builders.

Each function takes and returns Spark SQL expression strings for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The export tables are wide, and one string per column reaches the
JVM in a single Py4J call, whereas a tree of ``Column`` objects needs several calls per node.
"""
