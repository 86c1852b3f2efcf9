"""Preparation of text collections for language-model training.

Each module holds one operator on DataFrames: stable sharding, sequence
packing, license and secret scans, quality rules, exact vector search,
near-duplicate detection, removal of repeated passages, source mixing and
language-model scoring. ``jobs`` applies them to a folder of tables.
"""
