"""Metrics for the four sales dashboards."""
