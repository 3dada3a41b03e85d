"""Operators that prepare text corpora for training: filter, deduplicate, mix, encode, lay out."""
