"""Readers: stored tables (batch and streaming), workbooks, registry documents, site databases."""
