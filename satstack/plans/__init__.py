"""Domain jobs.  Each function maps input DataFrames to an output DataFrame."""
