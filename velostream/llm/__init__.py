"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames plus the query that applies it to a whole table.
Nothing outside this package imports it.
"""
