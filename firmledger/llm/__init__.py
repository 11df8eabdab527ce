"""Corpus preparation for language model training: filtering, deduplication, layout and packing.

Each operator takes DataFrames and returns its full output, such as spans, cleaned text or token
ids. ``queries`` runs the operators on a data directory. Nothing else in the library depends on
this package.
"""
