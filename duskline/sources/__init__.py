"""Readers for input tables, JSON responses, CSV files and the remote log service."""
