"""Operators that prepare web text for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame; ``jobs`` applies them to
the tables of a folder. Nothing else in the library imports this subpackage.
"""
