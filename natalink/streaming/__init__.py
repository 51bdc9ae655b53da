"""Structured Streaming jobs for incremental processing of survey records and scores."""
