"""Readers and writers for files, catalog tables, databases, external stores and raw text lines."""
