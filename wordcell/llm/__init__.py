"""Preparing text corpora for model training: filtering, deduplication, mixing, encoding."""
