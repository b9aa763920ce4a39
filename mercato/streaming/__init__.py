"""Structured Streaming jobs that keep the order fact and monthly sales current."""
