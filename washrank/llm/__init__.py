"""Preparation of text corpora for training: filtering, duplicate removal,
token counts, packing, sharding, extraction and vector search.

Nothing else in the library depends on this package.
"""
