"""Readers and writers: Parquet tables, delimited review text, graphs and models."""
