"""Operators that prepare text corpora and vectors for training language models.

Every operator takes DataFrames and returns DataFrames. ``jobs`` applies them to stored tables.
"""
