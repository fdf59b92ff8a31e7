"""Structured Streaming jobs: continuous loads, upserts and monitors."""
