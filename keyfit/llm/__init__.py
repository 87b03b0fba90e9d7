"""Preparing training text: language ID, de-duplication, mixing, filters and token files.

Every module holds one operator on DataFrames of documents (``doc_id``, ``text`` and
any other columns) or embeddings; ``queries`` applies them to stored tables.  Nothing
else in the library imports this package.
"""
