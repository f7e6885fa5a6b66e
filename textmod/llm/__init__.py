"""Preparing text corpora for language-model training: sharding, deduplication, decontamination, mixing, packing."""
