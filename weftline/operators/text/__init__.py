"""Inverted indexes, search, and word co-occurrence statistics."""
