"""Structured Streaming jobs that keep tables current as log files and extracts arrive."""
