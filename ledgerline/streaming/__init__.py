"""Structured Streaming versions of the feature and news jobs."""
