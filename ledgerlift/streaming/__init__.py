"""Structured Streaming jobs that incrementally update the books as exports arrive."""
