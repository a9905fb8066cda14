"""Business logic that transforms input DataFrames into tables and reports."""
