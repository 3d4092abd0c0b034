"""Readers and writers for text, CSV, JSON, LIBSVM and Parquet data."""
