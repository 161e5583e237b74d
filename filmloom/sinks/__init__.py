"""Sinks for documents, indexes and sync progress."""
