"""Readers: raw tables, CSV export lines, the order-line feed and stored reports."""
