"""Structured Streaming jobs and the changelog tables they write."""
