"""Detect, quarantine and repair data quality issues in the feeds."""
