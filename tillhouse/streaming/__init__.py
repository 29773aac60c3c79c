"""Structured Streaming jobs that incrementally update tables as requests and files arrive."""
