"""Corpus preparation for language model training: filtering, deduplication, scoring, encoding and packing.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Null text is always treated as an empty string.
Nothing else in the library depends on this subpackage.
"""
