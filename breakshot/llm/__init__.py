"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder
of tables.  Nothing outside this subpackage depends on it.
"""
