"""Structured Streaming jobs over landed pitch rows."""
