"""Batch jobs: each takes paths, combines operators and writes tables."""
