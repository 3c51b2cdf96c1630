"""Structured Streaming jobs that incrementally update lake tables from files in an inbox folder."""
