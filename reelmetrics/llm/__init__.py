"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator reads
``doc_id`` and ``text``, ignores all other columns regardless of name, treats null text as empty,
and returns one row per input row. Ids are not primary keys: they may be null or duplicated.
"""
