"""Operators that prepare training data for language models.

Each module holds one operator over DataFrames; ``queries`` applies them to
the shared tables. Nothing else in the library imports this package.
"""
