"""Preparing text for language-model training: filtering, deduplication, masking, mixing and packing."""
