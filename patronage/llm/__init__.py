"""Operators that prepare a text corpus for training language models.

Input DataFrames have an integer ``doc_id`` column and a ``text`` column. See this package's
``README.md`` for what each operator does and costs. Nothing else in the library depends on them.
"""
