"""Preparing text for language-model training: filters, deduplication, tokens.

Each module holds one operator on DataFrames; :mod:`ledgerlens.llm.jobs` applies
them to the ``documents``, ``pages`` and ``embeddings`` tables.
"""
