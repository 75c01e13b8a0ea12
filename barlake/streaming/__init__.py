"""Structured Streaming jobs that keep the store current as landed files arrive."""
