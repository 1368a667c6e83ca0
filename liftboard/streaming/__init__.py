"""Structured Streaming jobs that keep the feed's current view and outputs up to date."""
