"""Structured Streaming jobs for the document feed and incoming annotations."""
