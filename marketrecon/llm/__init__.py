"""Operators for preparing language-model training data from a document table.

Each module holds one operator on DataFrames and the query that applies it to a folder of
tables. A document table has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
operators need only the columns they name and carry any others along.
"""
