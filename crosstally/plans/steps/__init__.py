"""Intermediate steps of the daily jobs, for tracing an unexpected value back to its source.

Each named query runs the production job code on the full feed and stops after a given step.
"""
