"""Diagnostics for feed operators: run activity, change tracking and data quality checks."""
