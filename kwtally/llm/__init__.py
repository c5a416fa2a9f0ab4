"""Preparing text collections for model training: filtering, deduplication, packing."""
