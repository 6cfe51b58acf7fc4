"""Operators for preparing text corpora at scale: sketches, near-duplicate
removal, quality scoring, source mixing and tokenization."""
