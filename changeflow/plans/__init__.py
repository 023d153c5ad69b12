"""Batch jobs: each builds one result DataFrame from message tables."""
