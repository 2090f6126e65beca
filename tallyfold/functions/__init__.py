"""Column expressions: per-row parsing, tokenising and formatting rules.

They are built only from Spark's built-in functions, so they run inside
whole-stage code generation on the executors.
"""
