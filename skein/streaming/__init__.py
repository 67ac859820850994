"""Structured Streaming jobs over the live post topic and the collector's files."""
