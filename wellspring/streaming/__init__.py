"""Structured Streaming jobs that keep the stored tables current as report lines and payloads arrive."""
