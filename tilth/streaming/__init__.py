"""Structured Streaming jobs that incrementally update logs, aggregates and recommendations as files arrive."""
