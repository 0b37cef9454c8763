"""Operators for preparing text corpora at scale: filtering, near-duplicates, search, tokens, packing."""
