"""Readers and writers: raw tables, CSV relations and stored graph tables."""
