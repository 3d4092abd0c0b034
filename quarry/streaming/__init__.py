"""Structured Streaming helpers: file sources with declared schemas and snapshot sinks."""
