"""Column expressions. All use Spark SQL built-ins, so they run within whole-stage code generation.

Column arguments are strings containing a column name or a SQL expression.
"""
