"""Structured Streaming jobs over tabs that keep receiving rows."""
