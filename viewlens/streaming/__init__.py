"""Structured Streaming jobs over the log and the landing area."""
