"""Operators that prepare text corpora for training: cleaning, deduplication, mixing and encoding."""
