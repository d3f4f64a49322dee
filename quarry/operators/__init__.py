"""Reusable DataFrame operators.  Each takes DataFrames and column names and returns
a lazy DataFrame (or a small plan object of DataFrames); none collects rows to the
driver."""
