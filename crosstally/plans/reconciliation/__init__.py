"""Reconciliation of deal counts across the CRM, web analytics and the ad platform."""
