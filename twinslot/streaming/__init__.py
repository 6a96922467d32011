"""Structured Streaming versions of the merge, page import and status monitor jobs."""
