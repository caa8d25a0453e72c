"""Operators that prepare a text corpus for training a language model.

A documents table has the columns `doc_id` and `text`; other columns are passed through. Operators
that add columns overwrite any of the same name. Nothing else in the library imports this package.
"""
