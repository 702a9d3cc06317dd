"""Retail and production star-schema reports. Each takes typed DataFrames and returns a DataFrame."""
