"""Operators that prepare web-scale text for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames
with the names of the id and text columns as arguments, and a job of
``(spark, base_dir)`` that applies it to the tables of a folder.

Shared conventions: a NULL text counts as an empty one unless the docstring
says otherwise; columns that an operator adds replace columns of the same
name; a row is told apart by its id and its text, so exact repeats of a row
are judged as one and all of them come back with the same result.
"""
