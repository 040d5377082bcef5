"""Structured Streaming queries that apply the batch operators to files as they arrive."""
