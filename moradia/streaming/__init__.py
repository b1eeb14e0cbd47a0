"""Structured Streaming versions of the cleaning and payment jobs."""
