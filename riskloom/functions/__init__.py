"""Scalar and array functions.

Each function takes Spark SQL expression strings and returns one for use with `selectExpr` or
`pyspark.sql.functions.expr`. Feature tables have hundreds of derived columns, and a SQL string
costs one JVM call per column, whereas the `Column` API costs about a dozen calls per operator.
"""
