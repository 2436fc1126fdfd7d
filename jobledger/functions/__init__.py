"""Column expressions: statuses, hours, money, alerts and JSON texts.

Everything here is a native Spark expression, so it stays inside whole-stage code
generation; nothing runs row by row in Python.
"""
