"""Preparing text corpora for language models: cleaning, deduplication, tokens.

Each module holds one operator on DataFrames. ``queries`` applies them to the
tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a folder. Nothing
outside this package imports it.
"""
