"""Streaming versions of the jobs (Structured Streaming)."""
