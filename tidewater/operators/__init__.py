"""Generic DataFrame operators, parameterized by column names.

Each operator is a composition of built-in Spark operators; none collects data on the
driver. Operators that follow a key through time split hot keys by time bucket, so one key
holding a large share of all rows does not land in one task.
"""
