"""Batch reports over stored posts and messages. Each report takes DataFrames and returns a DataFrame."""
