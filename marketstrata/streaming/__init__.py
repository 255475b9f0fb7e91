"""Structured Streaming jobs that incrementally update a lake as files arrive."""
