"""Reusable DataFrame operators. Each takes DataFrames and column names and
returns a lazy DataFrame; none collects data to the driver."""
