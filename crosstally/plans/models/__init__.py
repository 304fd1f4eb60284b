"""Predictive models used to distinguish anomalies from normal behaviour."""
