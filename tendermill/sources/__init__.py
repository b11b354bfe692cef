"""Readers for the input tables and the portal's export files."""
