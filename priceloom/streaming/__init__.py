"""Stored tables updated incrementally by Structured Streaming as order lines and ad reports arrive."""
