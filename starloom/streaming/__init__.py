"""Structured Streaming jobs: keyed upserts of order lines, monthly totals, the change feed."""
