"""Continuous screening and running counts over landed files with Structured Streaming."""
