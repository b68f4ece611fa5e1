"""Structured Streaming jobs: per-batch and running counts, record echo, resume."""
