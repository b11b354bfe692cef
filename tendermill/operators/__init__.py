"""Transformations from raw lines to tender documents. Each takes and returns DataFrames."""
