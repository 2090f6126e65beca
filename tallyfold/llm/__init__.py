"""Preparing text for training language models: packing, deduplication, filtering, mixing and search."""
