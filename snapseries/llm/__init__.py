"""Corpus preparation for language-model training: filtering, deduplication, archives, shards.

Nothing outside this subpackage imports it.  Operators take and return
DataFrames; ``jobs`` holds the runs over the landed tables of one folder.
"""
