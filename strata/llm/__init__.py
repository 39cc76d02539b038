"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``jobs`` applies them to the tables
``documents`` and ``pages``. Nothing else in the library depends on this package.
"""
