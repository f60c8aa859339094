"""Readers and writers: tables at rest, landed files and file streams."""
