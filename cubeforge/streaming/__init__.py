"""Structured Streaming jobs: totals kept current from arriving order lines."""
