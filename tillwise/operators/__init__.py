"""Analyses and their shared transformations. Each takes DataFrames and returns a DataFrame."""
