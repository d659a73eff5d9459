"""Data quality checks and audits that replace database constraints and reconcile the layers."""
