"""Operators: validation, parsing, aggregation, ranking and record merging."""
