"""Preparation of large text corpora for language-model training.

Document filters (quality, toxicity), de-duplication (lines, documents), tokenization and packing, token files,
token-count rollups and vector search, all as Spark jobs over tables of documents or vectors.
"""
