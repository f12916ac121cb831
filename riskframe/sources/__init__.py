"""Readers and writers for input tables, CSV files, job outputs and mutable tables."""
