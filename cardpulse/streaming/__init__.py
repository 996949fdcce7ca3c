"""Structured Streaming jobs and the endless transaction generator."""
