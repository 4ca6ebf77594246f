"""Operators for preparing text corpora: deduplication, filtering, redaction, tokenizing and packing."""
