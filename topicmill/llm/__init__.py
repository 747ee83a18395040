"""Operators that turn a raw corpus into training data for language models.

They expect documents with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""
