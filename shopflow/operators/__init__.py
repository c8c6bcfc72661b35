"""Analyses over event DataFrames.  Each takes DataFrames and returns a lazy
DataFrame; none collects rows, creates a session or knows a path."""
