"""Preparing text for language-model training: cleaning, deduplication, mixing, token files.

Every module takes a table of documents (``doc_id`` bigint, ``text`` string,
``source`` and ``lang`` where a job needs them; other columns are ignored) and
returns a table keyed by ``doc_id``. A null text counts as an empty one.
"""
