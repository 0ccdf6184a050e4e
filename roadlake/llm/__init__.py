"""Preparation of text corpora: cleaning, filtering, deduplication, search and packing.

Every operator takes and returns DataFrames; :mod:`roadlake.llm.jobs` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
