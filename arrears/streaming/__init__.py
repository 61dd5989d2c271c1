"""Structured Streaming jobs over allocation and receipt feeds."""
