"""Corpus preparation for language-model training: filtering, deduplication, mixing, packing and sharding."""
