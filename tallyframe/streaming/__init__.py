"""Structured Streaming jobs over event deliveries."""
