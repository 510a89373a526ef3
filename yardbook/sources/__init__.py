"""Readers and writers for provider files, published tables, season datasets and databases."""
