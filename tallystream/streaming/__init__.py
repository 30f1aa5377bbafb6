"""Structured Streaming forms of the jobs: the same transforms on unbounded input."""
