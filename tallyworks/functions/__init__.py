"""Column functions for parsing and cleaning raw values.

All use built-in Spark expressions, never raise on invalid input, and are independent of the
session's ANSI mode and time zone.
"""
