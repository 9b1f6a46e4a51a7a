"""Structured Streaming versions of the upload and answer flows."""
