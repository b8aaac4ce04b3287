"""Directed graphs as two DataFrames and vertex-centric computation over them."""
