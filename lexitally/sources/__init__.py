"""Readers and writers for raw text files, key/value text, Parquet tables and scratch space."""
