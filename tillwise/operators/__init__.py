"""Reusable operators that transform DataFrames or fit models. They take column names, never table names."""
