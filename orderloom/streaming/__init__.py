"""Structured Streaming jobs whose output is independent of batch boundaries, row order and restarts."""
