"""Structured Streaming jobs that keep stored tables up to date and resume exactly where they stopped."""
