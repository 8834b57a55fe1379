"""Structured Streaming jobs over arriving task snapshot rows."""
