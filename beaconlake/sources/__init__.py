"""Readers and writers for Parquet inputs, published tables, JSON archives, dumps and databases."""
