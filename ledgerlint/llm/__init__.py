"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables ``documents``, ``pages``, ``labels``
and ``embeddings`` of an input folder.
"""
