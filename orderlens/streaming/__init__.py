"""Structured Streaming over the order-line feed."""
