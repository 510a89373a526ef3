"""Structured Streaming jobs that update tables incrementally as feed data arrives."""
