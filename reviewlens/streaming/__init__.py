"""Structured Streaming jobs over the JSON Lines landing feed."""
