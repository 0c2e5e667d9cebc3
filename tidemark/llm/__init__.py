"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them
to a dataset folder.  Nothing outside this package depends on it.
"""
