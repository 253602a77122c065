"""Text indexing, word co-occurrence, cycle search and set-similarity joins on Spark DataFrames."""

__version__ = "0.1.0"
