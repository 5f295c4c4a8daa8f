"""Structured Streaming jobs: counts, edges, answers and quarantines kept current."""
