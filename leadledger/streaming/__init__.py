"""Structured Streaming versions of the cleaners and of the live dashboards."""
