"""Builders for scalar Spark SQL expressions.

Each function takes SQL expression strings, such as column names, and returns one. The results
are composable and work in ``selectExpr``, ``where`` and hand-written SQL. None depends on
the session's time zone or ANSI mode.
"""
