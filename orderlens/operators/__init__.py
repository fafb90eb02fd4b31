"""Relational building blocks over order lines and the reports derived from them."""
