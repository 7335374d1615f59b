"""Incremental processing of arriving sample exports with Structured Streaming."""
