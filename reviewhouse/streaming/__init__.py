"""Structured Streaming jobs that keep stored tables and summaries current."""
