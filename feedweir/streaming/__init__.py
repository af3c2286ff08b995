"""Structured Streaming jobs that keep the warehouse and its running aggregates up to date."""
