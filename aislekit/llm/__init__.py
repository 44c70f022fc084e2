"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...) or raw web pages; ``queries`` applies them to a folder of
tables. Documents are identified by ``doc_id``.
"""
