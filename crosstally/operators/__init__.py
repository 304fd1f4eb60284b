"""Skew-tolerant DataFrame operators.

These are independent of domain concepts such as deals or sites. Column names starting with an
underscore are reserved for their internal use.
"""
