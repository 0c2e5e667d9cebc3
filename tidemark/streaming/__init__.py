"""Structured Streaming over the change-event topic of the source table."""
