"""Structured Streaming operators and jobs."""
