"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module, and ``jobs`` applies them to the stored corpus tables. Nothing else in the
library depends on this package.
"""
