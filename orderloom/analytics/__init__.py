"""Exact and approximate reports on sales, products and customers."""
