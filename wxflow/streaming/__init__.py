"""Structured Streaming runners for the load flows."""
