"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrame to DataFrame
with its own parameters, and beside it the job that applies the operator
to the tables of a folder with production settings.
"""
