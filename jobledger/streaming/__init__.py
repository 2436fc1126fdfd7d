"""Structured Streaming jobs that keep targets up to date as exports arrive."""
