"""Structured Streaming jobs over page fetches, listings and article exports."""
