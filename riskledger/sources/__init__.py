"""Readers and writers: raw extracts in, published tables and CSV exports out."""
