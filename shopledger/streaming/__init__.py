"""Structured Streaming jobs that keep prices, stock and derived tables current as changes arrive."""
