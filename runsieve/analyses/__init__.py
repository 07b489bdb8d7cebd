"""Analyses of training runs, each a function from DataFrames to a DataFrame."""
