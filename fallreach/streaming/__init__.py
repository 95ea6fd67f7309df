"""Structured Streaming jobs that update results incrementally as files and edits arrive."""
