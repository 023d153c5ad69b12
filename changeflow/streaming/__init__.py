"""Structured Streaming jobs built on the batch functions."""
