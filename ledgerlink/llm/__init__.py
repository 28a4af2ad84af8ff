"""Preparing text corpora for language-model training: search, filters, de-duplication, counts and mixing.

Operators take DataFrames and name their columns as arguments; ``jobs`` applies
them to a folder of tables. Nothing else in the package imports this one.
"""
