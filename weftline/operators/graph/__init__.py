"""Paths, cycles, components and centrality in directed graphs."""
