"""Structured Streaming versions of the revenue, login and engagement jobs."""
