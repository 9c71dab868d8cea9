"""Prepare a text corpus for training a language model: filter, deduplicate, score, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, each returns all input rows with its output columns added, overwriting
any input columns of the same name. Empty input produces an empty result.
"""
