"""Structured Streaming jobs over the timesheet feed."""
