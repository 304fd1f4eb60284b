"""Readers for the input feeds and writers for the tables that the jobs maintain."""
