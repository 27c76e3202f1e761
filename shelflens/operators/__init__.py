"""Transformations and analyses that take and return DataFrames."""
