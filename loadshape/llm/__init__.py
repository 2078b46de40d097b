"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from a DataFrame of documents (or
conversations) to a DataFrame. ``queries`` applies them to the tables of a folder.
"""
