"""Structured Streaming jobs over the profile topic."""
