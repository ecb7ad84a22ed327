"""Preparing text corpora for language-model training.

Each module holds one operator: a function on DataFrames with its settings
as arguments, and a thin job that applies it to a whole table.
"""
