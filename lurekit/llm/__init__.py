"""Operators for preparing language-model training data.

Each module holds one operator, which takes DataFrames and column names, and
the jobs that apply it to the tables of a data folder.
"""
