"""Structured Streaming jobs that incrementally update a table as files arrive."""
