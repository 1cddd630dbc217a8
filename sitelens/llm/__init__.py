"""Operators that prepare text collections for language-model training.

Each module holds one operator as functions over DataFrames, and one thin job
that applies it to a folder of raw tables and returns a digest of its result.
"""
