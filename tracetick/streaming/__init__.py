"""Structured Streaming jobs over usage files, event files and raw lines as they land."""
