"""Preparing text corpora for language-model training: filtering, deduplication, mixing, packing.

Each module holds one operator over DataFrames and the query that applies it
to a folder of tables.
"""
