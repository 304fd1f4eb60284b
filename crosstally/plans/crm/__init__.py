"""Transformations that use only the CRM export: sites, deals, stages and prospects."""
