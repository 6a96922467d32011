"""Readers that parse raw source data into typed rows."""
