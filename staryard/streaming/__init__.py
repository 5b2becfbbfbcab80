"""Structured Streaming jobs that keep daily counts current as log files arrive."""
