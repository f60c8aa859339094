"""Structured Streaming jobs over landed payment and change files."""
