"""Structured Streaming with file sources and exactly-once sinks."""
