"""Structured Streaming loaders that apply complete snapshots as they arrive."""
