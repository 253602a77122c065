"""Similarity joins and frequent patterns over collections of token sets."""
