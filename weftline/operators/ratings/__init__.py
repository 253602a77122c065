"""Collaborative filtering on star ratings."""
