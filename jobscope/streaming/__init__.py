"""Structured Streaming jobs that keep per-file state current while captures land."""
