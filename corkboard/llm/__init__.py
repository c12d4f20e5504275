"""Operators that turn a web corpus into training data for language models.

Operators take DataFrames and column names. Unless documented otherwise, they preserve all input
rows and columns, including duplicate rows, and return an empty DataFrame for empty input.
An output column replaces an input column of the same name; no other name collisions can occur.

Nothing else in the library depends on this package.
"""
