"""Batch transformations that take and return DataFrames."""
