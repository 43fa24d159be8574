"""Structured Streaming jobs: batch replay, idempotent per-batch output, windows, state and delivery."""
