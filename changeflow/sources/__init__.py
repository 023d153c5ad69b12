"""Readers and writers for message tables, topic folders and text lines."""
