"""Analyses and jobs, each a function from DataFrames to a lazy DataFrame."""
