"""Operators that transform DataFrames or compute summary statistics, independent of file locations."""
