"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, an operator takes a DataFrame of documents with a long ``doc_id`` and a string ``text``,
ignores all other columns, treats null text as empty and returns an empty result for empty input. Nothing else
in the library depends on this package.
"""
