"""Operators that prepare document corpora for training language models.

Each operator takes DataFrames and returns DataFrames; ``queries`` applies them to
the tables of a data folder.
"""
