"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, null text is treated as empty, text is never truncated, each input row
produces one output row, and empty input produces empty output with the same schema. An operator
that adds a column overwrites any input column of that name and leaves the others unchanged.
"""
