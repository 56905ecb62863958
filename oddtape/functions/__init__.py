"""Row-level SQL expression builders and helpers for applying them.

Each builder takes Spark SQL expressions and returns one, for use in `selectExpr` or `F.expr`.
They use built-in functions only and do not depend on the session's time zone or ANSI mode.
"""
