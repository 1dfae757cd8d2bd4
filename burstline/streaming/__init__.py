"""Structured Streaming forms of the service's operators."""
