"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface on DataFrames;
``queries`` applies them to whole tables and reports digests of the results.
Nothing else in keyloom imports this package.
"""
