"""Structured Streaming jobs over arriving claims, offers and policy versions."""
