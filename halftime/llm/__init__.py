"""Operators that prepare training text: filtering, deduplication, scoring,
token accounting, mixing, packing and vector search."""
