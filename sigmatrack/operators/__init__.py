"""Operators on DataFrames: parsing, validation, tracking, reports and state checks."""
