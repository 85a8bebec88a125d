"""Structured Streaming versions of the jobs, over observation lines as they arrive."""
