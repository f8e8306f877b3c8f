"""Spark SQL expression builders for parsing dirty string data.

Every function takes and returns SQL expression strings; a plain column name is a valid expression.
Using strings means rules and cleaning steps can be declared without a SparkSession, stored in a
table and hashed for change detection. Catalyst compiles them like any other built-in expression.
None of them depends on the session time zone or raises on invalid input.

``formulas`` allows a PySpark ``Column`` to be used in place of an expression string.
"""
