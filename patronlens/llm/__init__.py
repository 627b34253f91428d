"""Operators that turn raw text into training data for language models.

All operators follow the same conventions. A word is a run of characters other than ASCII
whitespace. Null text is treated as an empty string. An empty input gives an empty result. Operators
that add columns overwrite existing columns of the same name and pass all other columns through,
regardless of their names.
"""
