"""Structured Streaming versions of the counting and filtering jobs."""
